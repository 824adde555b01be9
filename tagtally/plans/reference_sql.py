"""Reference SQL (DuckDB dialect) stating what the jobs compute, used to test them.

Each constant is a complete query over the input tables registered as views under their table
names (``sheet_files``, ``listings``, ``lexicon_entries``, ``stopword_list``,
``spelling_variants``). They restate the semantics in the most direct form -- global windows,
per-occurrence joins, ``count(DISTINCT ...)`` -- and are not meant to scale.
"""

PADDING = "(' ' || chr(9) || chr(10) || chr(13))"


def _clean(col: str) -> str:
    return f"nullif(trim({col}, {PADDING}), '')"


CATALOG_CTE = """
workbooks AS (
  SELECT sheet_name, modified_date FROM sheet_files
  WHERE ends_with(sheet_name, '.xlsx') AND NOT starts_with(sheet_name, '~$') AND size_bytes > 0
),
catalog AS (
  SELECT CAST(row_number() OVER (ORDER BY sheet_name) AS INTEGER) AS sheet_id, sheet_name,
         modified_date
  FROM workbooks
)"""

CANDIDATES_CTE = CATALOG_CTE + """,
positions AS (
  SELECT l.*, c.sheet_id, c.modified_date,
         row_number() OVER (PARTITION BY l.sheet_name, l.row_index) AS copy_no
  FROM listings l JOIN catalog c ON l.sheet_name = c.sheet_name
),
candidates AS (
  SELECT sheet_id, sheet_name, modified_date,
         CAST(dense_rank() OVER (PARTITION BY sheet_id ORDER BY row_index) AS INTEGER) AS item_id,
         category, brand, retailer, style_name, color, currency, original_price, markdown_pct,
         extract_date_raw, product_description
  FROM positions WHERE copy_no = 1
)"""

ITEMS_CTE = CANDIDATES_CTE + f""",
items AS (
  SELECT sheet_id, sheet_name, modified_date, item_id,
         {_clean('category')} AS category, {_clean('brand')} AS brand,
         {_clean('retailer')} AS retailer, {_clean('style_name')} AS style_name,
         {_clean('color')} AS color, {_clean('currency')} AS currency, original_price,
         markdown_pct, extract_date_raw, {_clean('product_description')} AS product_description
  FROM candidates WHERE {_clean('category')} IS NOT NULL
)"""


def _pieces_cte(name: str, col: str) -> str:
    return f"""
{name}_pieces AS (
  SELECT sheet_id, item_id, CAST(generate_subscripts(p, 1) AS INTEGER) AS word_position,
         unnest(p) AS word
  FROM (SELECT sheet_id, item_id,
               string_split(lower(regexp_replace({col}, '[^a-zA-Z0-9 ]', '', 'g')), ' ') AS p
        FROM items WHERE {col} IS NOT NULL)
),
{name}_words AS (
  SELECT * FROM {name}_pieces
  WHERE word <> '' AND word NOT IN (SELECT word FROM stopword_list)
)"""


WORDS_CTE = ITEMS_CTE + "," + _pieces_cte("style", "style_name") + "," + _pieces_cte(
    "description", "product_description") + """,
all_words AS (
  SELECT *, upper(word) AS rev_word FROM style_words
  UNION ALL
  SELECT *, upper(word) AS rev_word FROM description_words
),
matches AS (
  SELECT w.sheet_id, w.item_id, w.word_position, w.word, w.rev_word, x.main_tag, x.sub_tag,
         x.entry_note
  FROM all_words w JOIN lexicon_entries x ON w.rev_word = x.rev_word
)"""


def with_ctes(ctes: str, body: str) -> str:
    return f"WITH {ctes.strip()}\n{body.strip()}\n"


def _by_item_id(sub_tag: str) -> str:
    return with_ctes(WORDS_CTE, f"""
SELECT rev_word, count(DISTINCT item_id) AS number_items_containing
FROM matches WHERE sub_tag = '{sub_tag}' GROUP BY rev_word""")


def _full_key(sub_tag: str) -> str:
    return with_ctes(WORDS_CTE, f"""
SELECT rev_word, count(DISTINCT (sheet_id, item_id)) AS number_items_containing
FROM matches WHERE sub_tag = '{sub_tag}' GROUP BY rev_word""")


SHEET_CATALOG_SQL = with_ctes(CATALOG_CTE, "SELECT * FROM catalog")

ITEMS_SQL = with_ctes(ITEMS_CTE, "SELECT * FROM items")

FIRST_SHEETS_ITEMS_SQL = with_ctes(ITEMS_CTE, "SELECT * FROM items WHERE sheet_id <= 5")

SHEET_FOUR_ITEMS_SQL = with_ctes(ITEMS_CTE, "SELECT * FROM items WHERE sheet_id = 4")

SHEET_ROW_RECONCILIATION_SQL = with_ctes(ITEMS_CTE, """
SELECT c.sheet_id, c.sheet_name,
       CAST(coalesce(r.n, 0) AS BIGINT) AS rows_read,
       CAST(coalesce(k.n, 0) AS BIGINT) AS items_kept,
       CAST(coalesce(r.n, 0) - coalesce(k.n, 0) AS BIGINT) AS rows_dropped
FROM catalog c
LEFT JOIN (SELECT sheet_name, count(*) AS n FROM listings GROUP BY sheet_name) r
  ON c.sheet_name = r.sheet_name
LEFT JOIN (SELECT sheet_id, count(*) AS n FROM items GROUP BY sheet_id) k
  ON c.sheet_id = k.sheet_id""")

QUARANTINE_SQL = with_ctes(CANDIDATES_CTE, f"""
SELECT sheet_id, item_id, sheet_name, category AS category_raw, style_name, product_description
FROM candidates WHERE {_clean('category')} IS NULL""")

SHEET_ITEM_COUNTS_SQL = with_ctes(ITEMS_CTE, """
SELECT c.sheet_id, c.sheet_name, c.modified_date, CAST(count(i.item_id) AS BIGINT) AS items
FROM catalog c LEFT JOIN items i ON c.sheet_id = i.sheet_id
GROUP BY c.sheet_id, c.sheet_name, c.modified_date""")

PARSED_EXTRACT_DATES_SQL = with_ctes(ITEMS_CTE, f"""
SELECT sheet_id, item_id, extract_date_raw,
       CASE WHEN regexp_full_match(trim(extract_date_raw, {PADDING}),
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(trim(extract_date_raw, {PADDING}), '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(trim(extract_date_raw, {PADDING}),
                                   '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
              THEN CAST(try_strptime(trim(extract_date_raw, {PADDING}), '%Y-%m-%d %H:%M:%S')
                        AS DATE)
       END AS extract_date
FROM items""")

LEXICON_TAG_COUNTS_SQL = """
SELECT main_tag, sub_tag, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(DISTINCT rev_word) AS BIGINT) AS keywords
FROM lexicon_entries GROUP BY main_tag, sub_tag
"""

UNMATCHABLE_ENTRIES_SQL = """
SELECT rev_word, main_tag, sub_tag,
       CASE WHEN rev_word IS NULL OR rev_word = '' THEN 'null'
            WHEN regexp_matches(rev_word, '[a-z]') THEN 'lower_case'
            ELSE 'other_character' END AS reason
FROM lexicon_entries
WHERE rev_word IS NULL OR NOT regexp_full_match(rev_word, '[A-Z0-9]+')
"""

MATCHES_SQL = with_ctes(WORDS_CTE, "SELECT * FROM matches")

MATCHES_AS_TEXT_SQL = with_ctes(WORDS_CTE, """
SELECT CAST(sheet_id AS VARCHAR) AS sheet_id, CAST(item_id AS VARCHAR) AS item_id,
       CAST(word_position AS VARCHAR) AS word_position, word, rev_word, main_tag, sub_tag,
       entry_note
FROM matches""")

DISTINCT_ITEM_MATCHES_SQL = with_ctes(WORDS_CTE, """
SELECT d.sheet_id, d.item_id, d.rev_word, x.main_tag, x.sub_tag, x.entry_note
FROM (SELECT DISTINCT sheet_id, item_id, rev_word FROM all_words) d
JOIN lexicon_entries x ON d.rev_word = x.rev_word""")

SHEET_FIVE_COLOUR_PART_MATCHES_SQL = with_ctes(WORDS_CTE, """
SELECT * FROM matches
WHERE main_tag = 'Attributes' AND sub_tag IN ('Colour', 'Part') AND sheet_id = 5""")

TUNIC_ITEM_COUNT_SQL = with_ctes(WORDS_CTE, """
SELECT rev_word, count(DISTINCT (sheet_id, item_id)) AS number_items_containing
FROM matches WHERE rev_word = 'TUNIC' GROUP BY rev_word""")

OFF_SHOULDER_COUNTS_SQL = with_ctes(WORDS_CTE, """
SELECT rev_word, count(DISTINCT item_id) AS number_items_containing FROM matches
WHERE rev_word IN ('OFF THE SHOULDER', 'OFFSHOULDER', 'OFFTHESHOULDER', 'OFF-THE-SHOULDER')
GROUP BY rev_word""")

COLD_SHOULDER_COUNTS_SQL = with_ctes(WORDS_CTE, """
SELECT rev_word, count(DISTINCT item_id) AS number_items_containing FROM matches
WHERE rev_word IN ('COLD SHOULDER', 'COLDSHOULDER') GROUP BY rev_word""")

SPELLING_VARIANT_COUNTS_SQL = with_ctes(WORDS_CTE, """
SELECT v.group_name, v.spelling,
       count(DISTINCT (m.sheet_id, m.item_id)) AS number_items_containing
FROM (SELECT DISTINCT group_name, spelling FROM spelling_variants) v
JOIN matches m ON m.rev_word = v.spelling
GROUP BY v.group_name, v.spelling""")

ITEM_KEYWORD_PROFILE_SQL = with_ctes(WORDS_CTE, """
SELECT sheet_id, item_id, sub_tag, list_sort(list(DISTINCT rev_word)) AS keywords
FROM matches GROUP BY sheet_id, item_id, sub_tag""")

PATTERN_BY_ITEM_ID_SQL = _by_item_id("Pattern")
MATERIAL_BY_ITEM_ID_SQL = _by_item_id("Material")
STRUCTURE_BY_ITEM_ID_SQL = _by_item_id("Structure")
LOOK_BY_ITEM_ID_SQL = _by_item_id("Look")
PERSON_BY_ITEM_ID_SQL = _by_item_id("Person")
STYLE_BY_ITEM_ID_SQL = _by_item_id("Style")
SHAPE_BY_ITEM_ID_SQL = _by_item_id("Shape")
PATTERN_ITEMS_SQL = _full_key("Pattern")
PART_ITEMS_SQL = _full_key("Part")

STYLE_LABELS_SQL = with_ctes(WORDS_CTE, """
SELECT rev_word, n AS number_items_containing, rev_word || ', ' || CAST(n AS VARCHAR) AS label
FROM (SELECT rev_word, count(DISTINCT item_id) AS n FROM matches WHERE sub_tag = 'Style'
      GROUP BY rev_word)""")

RANKED_PATTERN_ITEMS_SQL = with_ctes(WORDS_CTE, """
SELECT CAST(row_number() OVER (ORDER BY n DESC, rev_word) AS INTEGER) AS rank, rev_word,
       n AS number_items_containing
FROM (SELECT rev_word, count(DISTINCT (sheet_id, item_id)) AS n FROM matches
      WHERE sub_tag = 'Pattern' GROUP BY rev_word)
ORDER BY rank""")

PATTERN_TREEMAP_SQL = with_ctes(WORDS_CTE, """
SELECT rev_word || ', ' || CAST(n AS VARCHAR) AS label, n AS number_items_containing,
       round(n / sum(n) OVER (), 6) AS area_share
FROM (SELECT rev_word, count(DISTINCT item_id) AS n FROM matches WHERE sub_tag = 'Pattern'
      GROUP BY rev_word)""")

ATTRIBUTE_TREEMAP_SQL = with_ctes(WORDS_CTE, """
SELECT sub_tag, rev_word, rev_word || ', ' || CAST(n AS VARCHAR) AS label,
       n AS number_items_containing, round(n / sum(n) OVER (PARTITION BY sub_tag), 6) AS area_share
FROM (SELECT sub_tag, rev_word, count(DISTINCT item_id) AS n FROM matches
      WHERE sub_tag IN ('Pattern', 'Material', 'Structure', 'Look', 'Style', 'Shape')
      GROUP BY sub_tag, rev_word
      UNION ALL
      SELECT sub_tag, rev_word, count(DISTINCT (sheet_id, item_id)) AS n FROM matches
      WHERE sub_tag = 'Part' GROUP BY sub_tag, rev_word)""")

SHEET_PART_TREEMAP_SQL = with_ctes(WORDS_CTE, """
SELECT rev_word || ', ' || CAST(n AS VARCHAR) AS label, n AS number_items_containing,
       round(n / sum(n) OVER (), 6) AS area_share
FROM (SELECT rev_word, count(DISTINCT item_id) AS n FROM matches
      WHERE sheet_id = 5 AND sub_tag = 'Part' GROUP BY rev_word)""")

EXPORTED_REPORTS_SQL = with_ctes(WORDS_CTE, """
SELECT sub_tag, rev_word, n AS number_items_containing,
       rev_word || ', ' || CAST(n AS VARCHAR) AS label
FROM (SELECT sub_tag, rev_word, count(DISTINCT item_id) AS n FROM matches
      WHERE sub_tag IN ('Pattern', 'Material', 'Structure', 'Style', 'Shape')
      GROUP BY sub_tag, rev_word
      UNION ALL
      SELECT sub_tag, rev_word, count(DISTINCT (sheet_id, item_id)) AS n FROM matches
      WHERE sub_tag = 'Part' GROUP BY sub_tag, rev_word)""")

ALL_SUBTAG_ITEMS_SQL = with_ctes(WORDS_CTE, """
SELECT sub_tag, rev_word, count(DISTINCT (sheet_id, item_id)) AS number_items_containing
FROM matches GROUP BY sub_tag, rev_word""")

ALL_SUBTAG_BY_ITEM_ID_SQL = with_ctes(WORDS_CTE, """
SELECT sub_tag, rev_word, count(DISTINCT item_id) AS number_items_containing
FROM matches GROUP BY sub_tag, rev_word""")

ALL_SUBTAG_ESTIMATE_SQL = with_ctes(WORDS_CTE, """
SELECT sub_tag, rev_word, CAST(count(DISTINCT (sheet_id, item_id)) AS DOUBLE)
       AS number_items_estimate
FROM matches GROUP BY sub_tag, rev_word""")

SHEET_FIVE_SUBTAG_COVERAGE_SQL = with_ctes(WORDS_CTE, """
SELECT sub_tag, count(DISTINCT item_id) AS number_items_containing FROM matches
WHERE sheet_id = 5 AND main_tag = 'Attributes' GROUP BY sub_tag""")

SUBTAG_COVERAGE_BY_SHEET_SQL = with_ctes(WORDS_CTE, """
SELECT sheet_id, sub_tag, count(DISTINCT item_id) AS number_items_containing FROM matches
WHERE main_tag = 'Attributes' GROUP BY sheet_id, sub_tag""")

SHEET_FIVE_ATTRIBUTES_SQL = with_ctes(WORDS_CTE, """
SELECT sub_tag, rev_word, count(DISTINCT item_id) AS number_items_containing FROM matches
WHERE sheet_id = 5 AND sub_tag IN ('Colour', 'Pattern', 'Material', 'Structure', 'Look',
                                   'Person', 'Style', 'Shape', 'Part')
GROUP BY sub_tag, rev_word""")

SHEET_FIVE_COLOUR_SQL = with_ctes(WORDS_CTE, """
SELECT rev_word, count(DISTINCT item_id) AS number_items_containing FROM matches
WHERE sheet_id = 5 AND sub_tag = 'Colour' GROUP BY rev_word""")

SHEET_FIVE_PART_SQL = with_ctes(WORDS_CTE, """
SELECT rev_word, count(DISTINCT item_id) AS number_items_containing FROM matches
WHERE sheet_id = 5 AND sub_tag = 'Part' GROUP BY rev_word""")

KEYWORDS_BY_SHEET_SQL = with_ctes(WORDS_CTE, """
SELECT sheet_id, sub_tag, rev_word, count(DISTINCT item_id) AS number_items_containing
FROM matches GROUP BY sheet_id, sub_tag, rev_word""")

KEYWORDS_BY_BRAND_SQL = with_ctes(WORDS_CTE, """
SELECT i.brand, m.sub_tag, m.rev_word,
       count(DISTINCT (m.sheet_id, m.item_id)) AS number_items_containing
FROM matches m JOIN items i ON m.sheet_id = i.sheet_id AND m.item_id = i.item_id
GROUP BY i.brand, m.sub_tag, m.rev_word""")

KEYWORDS_BY_CATEGORY_SQL = with_ctes(WORDS_CTE, """
SELECT i.category, m.sub_tag, m.rev_word,
       count(DISTINCT (m.sheet_id, m.item_id)) AS number_items_containing
FROM matches m JOIN items i ON m.sheet_id = i.sheet_id AND m.item_id = i.item_id
GROUP BY i.category, m.sub_tag, m.rev_word""")

KEYWORD_SHEET_SPREAD_SQL = with_ctes(WORDS_CTE, """
SELECT sub_tag, rev_word, count(DISTINCT sheet_id) AS sheets,
       count(DISTINCT (sheet_id, item_id)) AS number_items_containing,
       min(sheet_id) AS first_sheet_id, max(sheet_id) AS last_sheet_id
FROM matches GROUP BY sub_tag, rev_word""")

STYLE_WORDS_SQL = with_ctes(WORDS_CTE, "SELECT * FROM style_words")

DESCRIPTION_WORDS_SQL = with_ctes(WORDS_CTE, "SELECT * FROM description_words")

MAX_PIECES_SQL = with_ctes(ITEMS_CTE, """
SELECT 'style_name' AS field,
       CAST(max(length(style_name) - length(replace(style_name, ' ', ''))) + 1 AS INTEGER)
       AS max_pieces FROM items
UNION ALL
SELECT 'product_description',
       CAST(max(length(product_description) - length(replace(product_description, ' ', '')))
            + 1 AS INTEGER) FROM items""")

TOKEN_COUNTS_SQL = with_ctes(WORDS_CTE, """
SELECT 'style_name' AS field,
       (SELECT count(*) FROM style_pieces WHERE word <> '') AS words_before,
       (SELECT count(*) FROM style_words) AS words_after
UNION ALL
SELECT 'product_description',
       (SELECT count(*) FROM description_pieces WHERE word <> ''),
       (SELECT count(*) FROM description_words)""")

STYLE_WORD_BY_ITEM_ID_SQL = with_ctes(WORDS_CTE, """
SELECT word, count(DISTINCT item_id) AS number_items_containing FROM style_words
GROUP BY word""")

DESCRIPTION_WORD_BY_ITEM_ID_SQL = with_ctes(WORDS_CTE, """
SELECT word, count(DISTINCT item_id) AS number_items_containing FROM description_words
GROUP BY word""")

WORD_ITEMS_BY_FIELD_SQL = with_ctes(WORDS_CTE, """
SELECT 'style_name' AS field, word,
       count(DISTINCT (sheet_id, item_id)) AS number_items_containing
FROM style_words GROUP BY word
UNION ALL
SELECT 'product_description', word, count(DISTINCT (sheet_id, item_id))
FROM description_words GROUP BY word""")

DESCRIPTION_WORD_ESTIMATE_SQL = with_ctes(WORDS_CTE, """
SELECT word, CAST(count(DISTINCT (sheet_id, item_id)) AS DOUBLE) AS number_items_estimate
FROM description_words GROUP BY word""")

ALL_WORDS_SQL = with_ctes(WORDS_CTE, "SELECT * FROM all_words")

DISTINCT_ITEM_WORDS_SQL = with_ctes(WORDS_CTE, """
SELECT DISTINCT sheet_id, item_id, rev_word FROM all_words""")
