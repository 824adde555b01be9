"""Reference SQL (DuckDB dialect) for the studies in :mod:`tagtally.plans.studies`, used to test them.

Each constant states the result in the most direct form, such as comparing every word with every
keyword, over the input tables registered as views under their names.
"""

from tagtally.plans.reference_sql import PADDING, WORDS_CTE, with_ctes

_DATE = f"""
CASE WHEN regexp_full_match(trim(extract_date_raw, {PADDING}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN CAST(try_strptime(trim(extract_date_raw, {PADDING}), '%Y-%m-%d') AS DATE)
     WHEN regexp_full_match(trim(extract_date_raw, {PADDING}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
       THEN CAST(try_strptime(trim(extract_date_raw, {PADDING}), '%Y-%m-%d %H:%M:%S') AS DATE)
END"""


def _spaced(text: str) -> str:
    """A text's words in upper case, with one space before, between and after them."""
    return f"(' ' || upper(trim(regexp_replace({text}, '[^A-Za-z0-9]+', ' ', 'g'))) || ' ')"


PHRASE_ITEMS_SQL = with_ctes(WORDS_CTE + f""",
phrases AS (
  SELECT DISTINCT sub_tag, {_spaced('rev_word')} AS phrase FROM lexicon_entries
  WHERE contains(trim({_spaced('rev_word')}), ' ')
)""", f"""
SELECT p.sub_tag, trim(p.phrase) AS phrase, count(*) AS number_items_containing
FROM items i JOIN phrases p
  ON contains({_spaced('i.style_name')}, p.phrase) IS TRUE OR contains({_spaced('i.product_description')}, p.phrase) IS TRUE
GROUP BY ALL""")

SPELLING_SUGGESTIONS_SQL = with_ctes(WORDS_CTE + """,
words AS (
  SELECT rev_word, count(DISTINCT (sheet_id, item_id)) AS n FROM all_words
  WHERE rev_word NOT IN (SELECT rev_word FROM lexicon_entries WHERE rev_word IS NOT NULL) GROUP BY rev_word
),
keywords AS (
  SELECT DISTINCT rev_word AS keyword FROM lexicon_entries WHERE regexp_full_match(rev_word, '[A-Z0-9]{5,}')
)""", """
SELECT rev_word, keyword, n AS number_items_containing
FROM words JOIN keywords ON abs(length(rev_word) - length(keyword)) <= 1
WHERE levenshtein(rev_word, keyword) = 1""")

KEYWORD_ASSOCIATIONS_SQL = with_ctes(WORDS_CTE + """,
has_keyword AS (SELECT DISTINCT sheet_id, item_id, rev_word FROM matches),
single AS (SELECT rev_word, count(*) AS n FROM has_keyword GROUP BY rev_word),
both_of AS (
  SELECT a.rev_word AS keyword_a, b.rev_word AS keyword_b, count(*) AS items_both
  FROM has_keyword a JOIN has_keyword b ON a.sheet_id = b.sheet_id AND a.item_id = b.item_id AND a.rev_word < b.rev_word
  GROUP BY ALL
)""", """
SELECT keyword_a, keyword_b, items_both, a.n AS items_a, b.n AS items_b,
       items_both * (SELECT count(*) FROM items) / CAST(a.n * b.n AS DOUBLE) AS lift
FROM both_of JOIN single a ON a.rev_word = keyword_a JOIN single b ON b.rev_word = keyword_b""")

SYNONYM_CANDIDATES_SQL = with_ctes(WORDS_CTE + """,
following AS (
  SELECT upper(word) AS u, upper(lead(word) OVER (PARTITION BY sheet_id, item_id ORDER BY word_position)) AS v FROM style_words
  UNION ALL
  SELECT upper(word), upper(lead(word) OVER (PARTITION BY sheet_id, item_id ORDER BY word_position)) FROM description_words
),
near AS (
  SELECT w, v, count(*) AS n
  FROM (SELECT u AS w, v FROM following UNION ALL SELECT v, u FROM following) WHERE w IS NOT NULL AND v IS NOT NULL GROUP BY ALL
),
norms AS (SELECT w, sqrt(sum(CAST(n AS DOUBLE) * n)) AS norm FROM near GROUP BY w),
tagged AS (SELECT DISTINCT rev_word FROM lexicon_entries WHERE rev_word IS NOT NULL),
untagged AS (
  SELECT rev_word FROM all_words WHERE rev_word NOT IN (SELECT rev_word FROM tagged)
  GROUP BY rev_word HAVING count(DISTINCT (sheet_id, item_id)) >= 10
),
scored AS (
  SELECT a.w AS keyword, b.w AS candidate,
         round(sum(CAST(a.n AS DOUBLE) * b.n) / any_value(x.norm * y.norm), 6) AS similarity
  FROM near a JOIN near b ON a.v = b.v JOIN norms x ON x.w = a.w JOIN norms y ON y.w = b.w
  WHERE a.w IN (SELECT rev_word FROM tagged) AND b.w IN (SELECT rev_word FROM untagged) GROUP BY a.w, b.w
),
ranked AS (
  SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY similarity DESC, candidate) AS INTEGER) AS rank,
         candidate, similarity
  FROM scored WHERE similarity > 0
)""", "SELECT * FROM ranked WHERE rank <= 5")

_PRODUCT = "brand, retailer, style_name, color, currency"

PRICE_HISTORY_SQL = with_ctes(WORDS_CTE + f""",
dated AS (SELECT *, {_DATE} AS day FROM items WHERE style_name IS NOT NULL),
days AS (
  SELECT * FROM dated WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_PRODUCT}, day ORDER BY sheet_id DESC, item_id DESC) = 1
),
flagged AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND original_price IS NOT DISTINCT FROM lag(original_price) OVER w
                  AND markdown_pct IS NOT DISTINCT FROM lag(markdown_pct) OVER w THEN 0 ELSE 1 END AS starts
  FROM days WINDOW w AS (PARTITION BY {_PRODUCT} ORDER BY day)
),
periods AS (SELECT *, sum(starts) OVER (PARTITION BY {_PRODUCT} ORDER BY day) AS period FROM flagged),
merged AS (
  SELECT {_PRODUCT}, period, min(day) AS first_seen, max(day) AS last_seen, first(original_price) AS original_price,
         first(markdown_pct) AS markdown_pct
  FROM periods GROUP BY {_PRODUCT}, period
)""", f"""
SELECT {_PRODUCT}, first_seen, last_seen, original_price, markdown_pct,
       lag(original_price) OVER (PARTITION BY {_PRODUCT} ORDER BY period) AS previous_price
FROM merged""")

PRICE_PROFILE_SQL = with_ctes(WORDS_CTE + """,
priced AS (SELECT * FROM items WHERE original_price IS NOT NULL),
tagged AS (SELECT DISTINCT sheet_id, item_id, sub_tag, rev_word FROM matches),
currencies AS (SELECT currency, median(original_price) AS price FROM priced GROUP BY currency)""", """
SELECT p.currency, t.sub_tag, t.rev_word, count(*) AS priced_items, median(p.original_price) AS median_price,
       median(p.markdown_pct) AS median_markdown_pct, any_value(c.price) AS currency_median_price
FROM priced p JOIN tagged t USING (sheet_id, item_id) JOIN currencies c ON c.currency IS NOT DISTINCT FROM p.currency
GROUP BY p.currency, t.sub_tag, t.rev_word""")

KEYWORD_TRENDS_SQL = with_ctes(WORDS_CTE + f""",
dated AS (SELECT sheet_id, item_id, CAST(date_trunc('month', {_DATE}) AS DATE) AS month FROM items),
months AS (SELECT month, count(*) AS month_items FROM dated WHERE month IS NOT NULL GROUP BY month),
counts AS (
  SELECT month, sub_tag, rev_word, count(DISTINCT (sheet_id, item_id)) AS n
  FROM matches JOIN dated USING (sheet_id, item_id) WHERE month IS NOT NULL GROUP BY ALL
)""", """
SELECT c.month, c.sub_tag, c.rev_word, c.n AS number_items_containing, m.month_items, c.n / m.month_items AS share,
       CASE WHEN b.month IS NOT NULL THEN coalesce(p.n / b.month_items, 0) END AS previous_share
FROM counts c JOIN months m ON m.month = c.month LEFT JOIN months b ON b.month = c.month - INTERVAL 1 MONTH
LEFT JOIN counts p ON p.month = b.month AND p.rev_word = c.rev_word AND p.sub_tag IS NOT DISTINCT FROM c.sub_tag""")


def _words_of(table: str) -> str:
    """Word occurrences without stopwords in both texts of a table of candidate rows."""
    return " UNION ALL ".join(f"""
  SELECT * FROM (SELECT sheet_id, item_id, unnest(string_split(lower(regexp_replace({field}, '[^a-zA-Z0-9 ]', '', 'g')), ' ')) AS word
                 FROM {table}) WHERE word <> '' AND word NOT IN (SELECT word FROM stopword_list)"""
                              for field in ("style_name", "product_description"))


SUGGESTED_CATEGORIES_SQL = with_ctes(WORDS_CTE + f""",
unsorted AS (SELECT * FROM candidates WHERE nullif(trim(category, {PADDING}), '') IS NULL),
seen AS (SELECT w.word, i.category FROM all_words w JOIN items i USING (sheet_id, item_id)),
counts AS (SELECT word, category, count(*) AS n FROM seen GROUP BY ALL),
sizes AS (
  SELECT category, count(*) AS items, (SELECT count(*) FROM seen s WHERE s.category = i.category) AS words
  FROM items i GROUP BY category
),
judged AS (SELECT u.* FROM ({_words_of('unsorted')}) u WHERE u.word IN (SELECT word FROM counts)),
known AS (SELECT sheet_id, item_id, count(*) AS known_words FROM judged GROUP BY ALL),
scored AS (
  SELECT j.sheet_id, j.item_id, c.category,
         round(any_value(ln(c.items / (SELECT count(*) FROM items)))
               + sum(ln((coalesce(n.n, 0) + 1) / (c.words + (SELECT count(DISTINCT word) FROM counts)))), 6) AS score
  FROM judged j CROSS JOIN sizes c LEFT JOIN counts n ON n.word = j.word AND n.category = c.category
  GROUP BY ALL
),
best AS (
  SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY sheet_id, item_id ORDER BY score DESC, category) = 1
)""", """
SELECT u.sheet_id, u.item_id, coalesce(k.known_words, 0) AS known_words, b.category AS suggested_category
FROM unsorted u LEFT JOIN known k USING (sheet_id, item_id) LEFT JOIN best b USING (sheet_id, item_id)""")
