"""The whole keyword analysis as one restartable run.

Steps, in order: item snapshot (and the quarantined rows), style-word snapshot, description-word
snapshot, match snapshot with its CSV export, and the attribute report export (headed CSV folders).
Each step reads the previous step's written snapshot, which cuts the lineage and lets a restart pick
up where a stopped run ended.

Each snapshot is one folder of files in the order of the listings, not a folder per workbook: every step reads
whole snapshots, and listing and committing thousands of small folders would take longer than the steps.

Every output is written to a folder of its own under ``versions/``. A small file under ``current/``
names the version that counts and is replaced in one move, so a reader sees the previous output or the
new one, and a stop at any moment leaves one of them. A version's name carries a fingerprint of its
inputs: the details of the listing files, the contents of the small tables, and the parameters. A rerun
with ``resume=True``, from any process, reuses an output whose fingerprint matches. Earlier versions
stay until the operator removes them.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtally.operators.items import ITEM_COLUMNS
from tagtally.operators.matching import match_lexicon
from tagtally.operators.reports import FULL_KEY, ITEM_ID_ONLY, N, add_label, attribute_frequency
from tagtally.operators.words import WORD_COLUMNS, extract_words, token_counts, union_fields
from tagtally.plans.inputs import KeywordJob
from tagtally.plans.schemas import (
    ITEM_SCHEMA,
    QUARANTINE_SCHEMA,
    REPORT_EXPORT_SCHEMA,
    WORD_SCHEMA,
    match_schema,
)
from tagtally.sources.snapshots import (
    export_matches_csv,
    export_reports,
    load_snapshot,
    read_reports,
    save_snapshot,
)
from tagtally.sources.listings import LISTING_SCHEMA
from tagtally.sources.tables import require_columns_in_every_file

log = logging.getLogger("tagtally")

STEPS = ("items", "style_words", "description_words", "matches", "reports")

#: Sub-tags exported counting item ids alone, and those exported counting true items.
EXPORTED_BY_ITEM_ID = ("Pattern", "Material", "Structure", "Style", "Shape")
EXPORTED_BY_FULL_KEY = ("Part",)


class _Pointers:
    """Small files that name the current version of each output, replaced in one move."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._folder = self._jvm.org.apache.hadoop.fs.Path(folder)
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._folder.getFileSystem(conf)
        self._files = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._fs.makeQualified(self._folder).toUri(), conf)

    def _path(self, name: str):
        return self._fs.makeQualified(self._jvm.org.apache.hadoop.fs.Path(self._folder, name))

    def get(self, name: str) -> str | None:
        path = self._path(name)
        if not self._fs.exists(path):
            return None
        stream = self._fs.open(path)
        try:
            return stream.readUTF()
        finally:
            stream.close()

    def set(self, name: str, version: str) -> None:
        draft = self._path(f"{name}-{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        stream.writeUTF(version)
        stream.close()
        rename = getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename")
        options = self._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        self._files.rename(draft, self._path(name), options)


def contents_signature(df: DataFrame) -> str:
    """Order-independent digest of the columns and rows of a small table."""
    row = df.select(F.xxhash64(*df.columns).alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("h") % F.lit(1 << 31)).alias("s"),
        F.bit_xor("h").alias("x")).first()
    return f"{df.schema.simpleString()}:{row.n}:{row.s}:{row.x}"


def files_signature(spark: SparkSession, files: list[str]) -> str:
    """Order-independent digest of the name, size and modification time of ``files``.

    The statuses come from Spark's own (parallel) file listing and are combined on the executors
    into one row; file contents are never read.
    """
    if not files:
        return "none"
    listed = spark.read.format("binaryFile").load(files).select(
        F.xxhash64("path", "length", "modificationTime").alias("h"))
    row = listed.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.col("h") % F.lit(1 << 31)).alias("s"),
                     F.bit_xor("h").alias("x")).first()
    return f"{row.n}:{row.s}:{row.x}"


@dataclass
class RunResult:
    """Where a run wrote its outputs, which steps it reused, and its token counts."""

    root: str
    reused: list[str] = field(default_factory=list)
    written: list[str] = field(default_factory=list)
    token_counts: list[tuple] = field(default_factory=list)


class KeywordRun:
    """Runs the steps of :data:`STEPS` for ``job`` into ``out_dir``."""

    def __init__(self, job: KeywordJob, out_dir: str, resume: bool = True):
        self.job = job
        self.spark = job.spark
        self.root = out_dir.rstrip("/")
        self.resume = resume
        self.pointers = _Pointers(self.spark, f"{self.root}/current")
        self.result = RunResult(self.root)
        self._fingerprint = self._input_fingerprint()

    # -- bookkeeping -------------------------------------------------------------------------------
    def _input_fingerprint(self) -> str:
        j = self.job
        small = [contents_signature(df) for df in (j.sheet_files, j.stopwords, j.lexicon)]
        text = "|".join([f"limit={j.limit}", f"sheets={j.sheet_ids}", *small, j.listings.schema.simpleString(),
                         files_signature(self.spark, j.listings.inputFiles())])
        return hashlib.sha1(text.encode()).hexdigest()[:16]

    def _step_fingerprint(self, step: str) -> str:
        self._fingerprint = hashlib.sha1(f"{self._fingerprint}/{step}".encode()).hexdigest()[:16]
        return self._fingerprint

    def _reusable(self, names: list[str], fp: str) -> bool:
        return self.resume and all(
            (self.pointers.get(name) or "").startswith(f"{name}-{fp}-") for name in names)

    def path(self, name: str) -> str:
        """The folder that holds the current version of an output."""
        version = self.pointers.get(name)
        if version is None:
            raise FileNotFoundError(f"{self.root} has no finished {name}")
        return f"{self.root}/versions/{version}"

    def _publish(self, name: str, write, fp: str) -> None:
        """Write a new version of ``name`` in full, then make it the current one."""
        version = f"{name}-{fp}-{uuid.uuid4().hex[:12]}"
        write(f"{self.root}/versions/{version}")
        self.pointers.set(name, version)

    def _step(self, step: str, outputs: dict) -> bool:
        """Write the outputs of a step unless finished ones can be reused; whether it wrote any."""
        fp = self._step_fingerprint(step)
        if self._reusable(list(outputs), fp):
            self.result.reused.append(step)
            log.info("step %s: reusing finished outputs", step)
            return False
        for name, write in outputs.items():
            self._publish(name, write, fp)
        self.result.written.append(step)
        log.info("step %s: written", step)
        return True

    # -- steps -------------------------------------------------------------------------------------
    def items(self) -> DataFrame:
        return load_snapshot(self.spark, self.path("items"), ITEM_SCHEMA)

    def words(self, field: str) -> DataFrame:
        return load_snapshot(self.spark, self.path(field), WORD_SCHEMA)

    def matches(self) -> DataFrame:
        return load_snapshot(self.spark, self.path("matches"), match_schema(self.job.lexicon))

    def run(self, stop_after: str | None = None) -> RunResult:
        """Run every step, or those up to and including ``stop_after``."""
        j = self.job
        for step in STEPS:
            if step == "items":
                written = self._step(step, {
                    "items": self._write_items,
                    "quarantine": lambda p: save_snapshot(j.load.quarantine, p, None)})
            elif step in ("style_words", "description_words"):
                text = "style_name" if step == "style_words" else "product_description"
                written = self._step(step, {step: lambda p, t=text: save_snapshot(
                    extract_words(self.items(), t, j.stopwords, j.stopwords_small)
                    .select(*WORD_COLUMNS), p, None)})
            elif step == "matches":
                def matches() -> DataFrame:
                    all_words = union_fields(self.words("style_words"),
                                             self.words("description_words"))
                    return match_lexicon(all_words, j.lexicon, j.lexicon_small)
                written = self._step(step, {
                    "matches": lambda p: save_snapshot(matches(), p, None),
                    "matches_csv": lambda p: export_matches_csv(self.matches(), p)})
            elif step == "reports":
                written = self._step(step, {"reports": lambda p: export_reports(self.export_table(), p)})
            if step == "description_words" and written:
                self.result.token_counts = [tuple(r) for r in token_counts(
                    self.items(), j.stopwords, small=j.stopwords_small, extracted={
                        "style_name": self.words("style_words"),
                        "product_description": self.words("description_words")}).collect()]
                for field_name, before, after in self.result.token_counts:
                    log.info("tokens in %s: %d before, %d after stopword removal", field_name,
                             before, after)
            if step == stop_after:
                break
        return self.result

    def _write_items(self, path: str) -> None:
        """The item snapshot, after every listing file is checked for the declared columns."""
        if self.job.listing_files:
            require_columns_in_every_file(self.spark, self.job.listing_files,
                                          LISTING_SCHEMA.fieldNames())
        save_snapshot(self.job.load.items.select(*ITEM_COLUMNS), path, None)

    def export_table(self) -> DataFrame:
        """The exported reports: five sub-tags counted by item id, Part by true items."""
        m = self.matches()
        by_id = attribute_frequency(m, EXPORTED_BY_ITEM_ID, ITEM_ID_ONLY)
        full = attribute_frequency(m, EXPORTED_BY_FULL_KEY, FULL_KEY)
        return add_label(by_id.unionByName(full))

    def pattern_report(self) -> DataFrame:
        """Which patterns do the most products mention: true items per Pattern keyword."""
        return attribute_frequency(self.matches(), ["Pattern"], FULL_KEY).select("rev_word", N)

    def exported_reports(self) -> DataFrame:
        return read_reports(self.spark, self.path("reports"), REPORT_EXPORT_SCHEMA)


def run_keyword_analysis(job: KeywordJob, out_dir: str, resume: bool = True,
                         stop_after: str | None = None) -> KeywordRun:
    """Run the whole analysis for ``job`` into ``out_dir``; returns the run for its outputs."""
    run = KeywordRun(job, out_dir, resume)
    run.run(stop_after)
    return run


__all__ = ["EXPORTED_BY_FULL_KEY", "EXPORTED_BY_ITEM_ID", "KeywordRun", "QUARANTINE_SCHEMA",
           "RunResult", "STEPS", "run_keyword_analysis"]
