"""DataFrame -> DataFrame steps of the analysis: items, words, lexicon matching and reports."""
