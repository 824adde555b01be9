"""Mixing, packing, token files, fingerprints, quality, archives and surrogates on small made-up tables."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagtally.llm import tokens
from tagtally.llm.fingerprints import fingerprint_edits
from tagtally.llm.mixing import mix_sources, take_mix
from tagtally.llm.packing import fullest, pack_documents, packing_plan
from tagtally.llm.quality import score_quality
from tagtally.llm.surrogates import replace_entities
from tagtally.llm.token_records import frame, tokenize_to_files, unframe
from tagtally.llm.tokens import WordEncoder
from tagtally.llm.warc import archive_pages, url_key


def ids_of(path, texts):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_source_mix(docs, rows, nothing):
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    weights = dict(zip(["a", "b", "c", None], [5, 2, 1, 5]))
    target, full = {}, set()
    while len(target) < 4:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        target = {s: 3 * sizes[s] if s in full else left * w / sum(v for k, v in weights.items() if k not in full)
                  for s, w in weights.items()}
        if over := {s for s in target if target[s] > 3 * sizes[s]}:
            full |= over
            target = {}
    mix = mix_sources(docs).collect()
    assert len(mix) == len(rows) and all(0 <= r.copies <= 3 and r.taken == r.copies * r.size for r in mix)
    for source in weights:
        own = [r for r in mix if r.source == source]
        assert own[0].source_size == sizes[source] and own[0].target == pytest.approx(target[source])
        assert sum(r.taken for r in own) == pytest.approx(target[source], abs=max(r.size for r in own))
    taken = take_mix(docs)
    assert taken.columns == docs.columns and taken.count() == sum(r.copies for r in mix)
    assert not mix_sources(nothing).count()


def test_mix_of_rows_without_own_ids(spark):
    # Made-up rows: null ids, and rows that repeat an id with the same or another text.
    rows = [(None, f"a b{' c' * (k % 3)}", "a") for k in range(12)] + [(7, "x y z", "b")] * 5 + [(7, "x y", "b"), (8, "x", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    expected = Counter()
    for r in mix_sources(table).collect():
        expected[r.doc_id, r.size, r.source] += r.copies
    assert Counter((r.doc_id, len(r.text.split()), r.source) for r in take_mix(table).collect()) == +expected


def test_fullest_sequence():
    assert fullest({7: 1, 5: 2, 3: 1}, 10) == {7: 1, 3: 1}
    assert fullest({6: 1, 5: 3}, 10) == {6: 1}
    plan = packing_plan({4: 1000, 6: 500, 10: 3}, 10)
    assert plan.sequence.max() < 753 and (plan.high - plan.low).sum() == 1503


@pytest.mark.parametrize("capacity", [16, 2048])
def test_packed_documents(docs, rows, nothing, tokenizer, capacity):
    path = tokenizer("byte_bpe_50k.json")
    expected = {row[0]: ids + [0] for row, ids in zip(rows, ids_of(path, [r[1] for r in rows]))}
    pieces = pack_documents(docs, path, capacity).collect()
    found = Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        ids = expected[p.doc_id]
        assert p.start == found[p.doc_id] and p.ids_crc32 == crc(ids[p.start:p.start + p.length])
        assert p.length == (len(ids) % capacity or min(len(ids), capacity) if p.piece == 0 else capacity)
        found[p.doc_id] += p.length
    assert found == {k: len(v) for k, v in expected.items()}
    ends = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= capacity and len(ends) <= sum(found.values()) / capacity * 1.05 + 1
    assert not pack_documents(nothing, path).count()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_beside_runs_of_white_space(tokenizer, name):
    texts = ["a\n\u00a0\u00a0b", "a\n\u00a0b c", "a \u00a0b", "a\n\tb", "a\r\nb", "a\u2003\u2003b\n"]
    assert [list(ids) for ids in WordEncoder(tokenizer(name))(texts)] == ids_of(tokenizer(name), texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_encoded_together(tokenizer, name, monkeypatch):
    # Made-up texts: marks and white space at the edges of words, and more words than are remembered.
    odd = ["", " ", "\n", "\tab cd\t", "\x01 a\x01b \x01", " a, b.", "a b \n", None,
           "\u0301a \u0301b", "\u00a0x.", "(a\n(b 's 't", "\ta.", "a\t"]
    texts = odd + [" ".join(f"w{chr(97 + k % 26)}{k * j}x" for k in range(300)) for j in range(1, 5)] + odd
    encoder = WordEncoder(tokenizer(name))
    encode, calls = encoder._encode, []
    encoder._encode = lambda new: calls.append(len(new)) or encode(new)
    monkeypatch.setattr(tokens, "MEMORY_WORDS", 500)
    monkeypatch.setattr(tokens, "SLICE_CHARS", 2000)
    assert [list(ids) for ids in encoder(texts)] == ids_of(tokenizer(name), texts)
    assert sum(calls) < 100


def test_token_files(docs, rows, nothing, tokenizer):
    path = tokenizer("word_bpe_49k.json")
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in tokenize_to_files(docs, path, end_id=1).collect()}
    start = 0
    for k, ids in sorted((row[0], ids + [1]) for row, ids in zip(rows, ids_of(path, [r[1] for r in rows]))):
        assert got[k] == (start, len(ids), crc(ids))
        start += len(ids)
    assert not tokenize_to_files(nothing, path, end_id=1).count()
    record = frame(b"data")
    assert unframe(record) == b"data"
    for damaged in (record[:-1], record[:12] + b"dat_" + record[16:]):
        with pytest.raises(ValueError):
            unframe(damaged)


def test_fingerprints(docs, rows, nothing):
    got = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    ordered = sorted((r[0], r[1] or "") for r in rows)
    by_text = {}
    for (k, text), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        row = got[k]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert by_text.setdefault(text, row.fingerprint) == row.fingerprint
        for likeness, other in ((row.near_edited, edited), (row.near_next, after)):
            a, b = (Counter(zip(w, w[1:] + [None])) for w in (text.split(), other.split()))
            truth = sum((a & b).values()) / sum((a | b).values()) if a or b else 1
            assert abs(likeness - truth) < 0.3
    assert not fingerprint_edits(nothing).count()


def test_fingerprints_of_uneven_weights(spark):
    # Made-up texts: one or ten pairs many times over, and single pairs that differ.
    def text(often, times, name, singles):
        return " ".join([f"w{k}" for k in range(often)] * times + [f"{name}{k}" for k in range(singles)])

    for often, times, singles in ((1, 2000, 100), (10, 100, 200)):
        texts = [text(often, times, name, singles) for name in "ab"]
        a, b = (Counter(zip(w, w[1:] + [None])) for w in map(str.split, texts))
        truth = sum((a & b).values()) / sum((a | b).values())
        table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
        assert truth > 0.7 and fingerprint_edits(table).first().near_next == pytest.approx(truth, abs=0.15)


def test_quality_of_held_out_rows(spark, nothing):
    # Made-up labels: texts of 1,000 documents in capital letters are the bad ones.
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, F.repeat(F.lit("LOUD WORDS "), F.lit(9)))
                                    .otherwise(F.concat(F.lit("calm words "), F.col("id"))).alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    scores = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert all(r.held_out == (zlib.crc32(str(k).encode()) % 5 == 0) for k, r in scores.items())
    assert all(r.predicted == (k % 4 != 0) and 0 <= r.score <= 1 for k, r in scores.items() if r.held_out)
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "x")], "doc_id int, text string")
    assert [r.score for r in score_quality(odd, labels.where("false")).collect()] == [0.5] * 3
    assert not score_quality(nothing, labels).count()


def test_archived_pages(spark):
    long = "<p>made up</p>" * 100
    pages = [(1, "http://www.b.example:80/x?q=1#top", long), (2, "https://b.example/x?q=1", long), (3, None, None),
             (4, "http://c.example", "short"), (5, "http://c.example/", "short"), (6, "odd url\n", long + "é"), (7, "", long)]
    table = spark.createDataFrame(pages, "page_id int, url string, html string").repartition(3)
    got = {r.page_id: r for r in archive_pages(table).collect()}
    assert len(got) == 7
    for k, _, html in pages:
        data = (html or "").encode()
        refers_to = 7 if html == long and k != 7 else None
        assert tuple(got[k]) == (k, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers_to else "response", refers_to)
    assert not archive_pages(table.where("false")).count()
    assert url_key("http://user@www.A.example:8080/B?c#d") == "example,a)/B?c"


def test_surrogates(spark, nothing):
    # Made-up persons, addresses and numbers.
    texts = ["Mrs. Erna Kowalski wrote to erna.k@mail.example.org from 10.1.2.3.", "Ask erna.k@mail.example.org or Erna.K@mail.example.org",
             "Call +1 (030) 555-1234 or +1 030 555 1234, card 4111 1111 1111 1111.", "clean text, 12 lines", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: r for r in replace_entities(table, "key").collect()}
    assert [rows[k].n_replaced for k in range(6)] == [3, 2, 3, 0, 0, 0]
    assert [rows[k].text for k in (3, 4, 5)] == texts[3:]
    mail = re.search(r"\S+@\S+\.example", rows[0].text)[0]
    assert mail in rows[1].text and rows[1].text.lower().count(mail.lower()) == 2 and "erna" not in rows[1].text.lower()
    assert re.match(r"Mrs\. [A-Z][a-z]+ [A-Z][a-z]{7} wrote to ", rows[0].text)
    first, second = re.findall(r"\+1 ([\d() -]{12,14})", rows[2].text)
    assert re.sub(r"\D", "", first) == re.sub(r"\D", "", second)
    digits = [int(d) for d in re.sub(r"\D", "", rows[2].text.split("card")[1])][::-1]
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert replace_entities(table, "other").where("doc_id = 0").first().text != rows[0].text
    assert not replace_entities(nothing, "key").count()


def test_surrogates_beside_long_runs(spark):
    # Made-up text with an unbroken run, as images embedded in a page have.
    run = "Ab1" * 200_000
    table = spark.createDataFrame([(1, f"{run} -jane.doe@example.org {run}")], "doc_id long, text string")
    text = replace_entities(table, "key").first().text
    assert text.startswith(f"{run} -") and text.endswith(f" {run}") and "jane.doe" not in text and text.count("@") == 1


def test_surrogates_of_names(spark):
    # Made-up persons and numbers.
    texts = ["Ms. Anna Miller called. Anna Miller paid. MILLER, not Millers.", "Mr Smith, Mr. Smith and Mr. John Smith",
             "Dr. Anna Miller met Mr. O'Brien, Mr. McDonald's aunt and Prof. J. van Dyke.", "Call 555-123-4567.", "Anna Miller"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: r for r in replace_entities(table, "key").collect()}
    assert [rows[k].n_replaced for k in range(5)] == [3, 3, 4, 1, 0] and rows[4].text == texts[4]
    first, last = re.match(r"Ms\. (\S+) (\w+) called\. \1 \2 paid\. ", rows[0].text).groups()
    assert rows[0].text.endswith(f" {last.upper()}, not Millers.") and "Anna" != first and "Miller" != last
    assert re.fullmatch(r"Mr (\w+), Mr\. \1 and Mr\. \S+ \1", rows[1].text) and "Smith" not in rows[1].text
    assert re.fullmatch(rf"Dr\. {first} {last} met Mr\. [A-Z]'[A-Z][a-z]+, Mr\. \w+'s aunt and Prof\. [A-Z]\. van [A-Z][a-z]+\.", rows[2].text)
    assert not re.search("Brien|Donald|Dyke", rows[2].text) and "555-123-4567" not in rows[3].text


def test_many_phone_numbers_keep_apart(spark):
    numbers = spark.range(3000).select(F.col("id").alias("doc_id"), F.format_string("+1 (%03d) 111", "id").alias("text"))
    short = numbers.withColumn("text", F.format_string("(%02d) 555 %04d", F.col("doc_id") % 100, "doc_id"))
    made = replace_entities(short, "key")
    assert made.select("text").distinct().count() == 3000 and made.where("n_replaced = 1").count() == 3000
