"""tagtally: keyword and attribute analytics over product listings, on Spark.

Product listings arrive as spreadsheet workbooks. Their style names and descriptions are split
into normalized words, stopwords are removed, the words are tagged against a hand-kept lexicon
(colour, pattern, material, shape, ...) and the reports count how many distinct products mention
each keyword or tag.

Modules:

* ``tagtally.sources``   -- workbook catalog, listing rows, lexicon, stopwords, snapshots, exports
* ``tagtally.functions`` -- column expressions and distributed helpers (numbering, sized broadcasts)
* ``tagtally.operators`` -- DataFrame -> DataFrame steps: items, words, matching, reports
* ``tagtally.plans``     -- named jobs over a folder of input tables and the whole restartable run
* ``tagtally.streaming`` -- Structured Streaming ingest and running keyword counts
"""

__version__ = "0.1.0"
