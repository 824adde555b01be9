"""Personal data in texts replaced by surrogates.

Every detected entity gets a made-up one of its kind: the same letters, digits and punctuation in the
same places, in the same script and case, a first name of the same gender, a card number with a right
check digit. Surrogates come from a keyed hash of the entity, so an entity keeps its surrogate in every
document and in any formatting, and nobody without the key can tell which entity it was.

Persons are found by a title before the name, and then wherever a word of the name stands in the same
text. Their names are replaced word by word, so Mr Smith and John Smith share a surname afterwards too.

Two entities may hash to one surrogate, and a surrogate may hit on a real entity. Both are looked for
over the whole corpus, and all but one of the entities concerned try again until no such case is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.llm.common import settled, without

#: Titles that name a person, by the gender that they tell, and first names to give out.
TITLES = {"f": r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа", "m": r"Mr|Herr|Monsieur|Señor|Sr|Господин",
          "u": r"Dr|Prof|Doctor|Professor"}
FIRST_NAMES = {
    "f": ["Alma", "Clara", "Dora", "Edith", "Greta", "Helen", "Irma", "Julia", "Laura", "Marta", "Nora", "Vera"],
    "m": ["Adam", "Bruno", "Carl", "David", "Emil", "Frank", "Hugo", "Ivan", "Jonas", "Martin", "Oscar", "Victor"],
    "f cyrillic": ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
    "m cyrillic": ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Сергей"],
}

#: One or more titles; a word of a name; what may stand before such a word and is no name.
TITLE = rf"(?<!\p{{L}})(?:(?:{'|'.join(TITLES.values())})\.? )+"
NAME = r"\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]+(?:['’-]\p{Lu}[\p{L}\p{M}]+)*"
BEFORE = r"(?:(?:\p{Lu}\.|van|von|der|den|de|del|di|da|la|le|bin) )*"

#: What each kind of entity looks like. Where two kinds could start at one place, the first counts.
KINDS = {
    # A mailbox starts where a word does and has 64 characters at most, so long unbroken runs are passed quickly.
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "person": rf"{TITLE}{BEFORE}{NAME}(?: {BEFORE}{NAME}){{0,2}}",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "secret": r"(?<![A-Za-z0-9])[0-9a-f]{32,128}(?![A-Za-z0-9])",
    "card": r"(?<![\d-])\d{4}(?:[ -]?\d{4}){2}[ -]?\d{3,4}(?![\d-])",
    "phone": r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)"
             r"|(?<![\d.-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\d-])",
}
ENTITY = "|".join(KINDS.values())

#: Quick test for texts that may hold an entity at all.
HINT = rf"[0-9@]|{'|'.join(TITLES.values())}"

#: Characters and the alphabet that their replacements come from.
ALPHABETS = [
    ("[0-9]", "0123456789"), ("[a-z]", "abcdefghijklmnopqrstuvwxyz"), ("[A-Z]", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("[а-яё]", "абвгдежзиклмнопрстуфхцчшэюя"), ("[А-ЯЁ]", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЭЮЯ"),
    ("[α-ω]", "αβγδεζηθικλμνξοπρστυφχψω"), ("[Α-Ω]", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"),
    (r"\p{Ll}", "abcdefghijklmnopqrstuvwxyz"), (r"\p{Lu}", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
]

FOUND = "__entities"


def _names_pattern(found: Column) -> Column:
    """A pattern for the names of the persons among ``found``, without their titles; null if there are none."""
    persons = F.filter(found, lambda v: v.rlike(f"^{TITLE}"))
    words = F.flatten(F.transform(persons, lambda v: F.regexp_extract_all(F.regexp_replace(v, f"^{TITLE}", ""), F.lit(NAME), F.lit(0))))
    # In descending order a name comes before its own beginning.
    any_ = F.array_join(F.reverse(F.array_sort(F.array_union(words, F.transform(words, F.upper)))), "|")
    return F.when(F.size(words) > 0, F.concat(
        F.lit(r"(?<!\p{L})(?:"), any_, F.lit(r")(?: (?:"), any_, F.lit(r"))*(?!\p{L})")))


def find_entities(text: Column) -> Column:
    """``found``, all entities in a text in order, and ``names``, the pattern for its persons' names or null."""
    titled = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)))
    titled = F.array(F.coalesce(titled, F.array().cast("array<string>")))
    named = F.transform(titled, lambda found: F.struct(found.alias("found"), _names_pattern(found).alias("names")))
    return F.transform(named, lambda x: F.struct(
        F.when(x["names"].isNull(), x["found"]).otherwise(
            F.regexp_extract_all(text, F.concat(F.lit(f"{ENTITY}|"), x["names"]), F.lit(0))).alias("found"),
        x["names"].alias("names")))[0]


def kind_of(value: Column) -> Column:
    """The kind of a detected entity."""
    kind = F.lit(None).cast("string")
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(value.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def canonical(value: Column, kind: Column) -> Column:
    """The form that all ways to write an entity share: lower case, and digits alone for numbers."""
    return F.when(kind.isin("card", "phone"), F.regexp_replace(value, r"\D", "")).otherwise(F.lower(value))


def _number(seed: Column, at: Column | int, below: int) -> Column:
    """A number below ``below`` for each place, from the hash ``seed``."""
    start = F.pmod(F.lit(at) * 4, F.lit(124)).cast("int") + 1
    return F.pmod(F.conv(F.substring(seed, start, F.lit(4)), 16, 10).cast("int"), F.lit(below))


def _refilled(value: Column, seed: Column) -> Column:
    """``value`` with every letter and digit replaced by another of its script and case."""
    def other(char: Column, at: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(value, F.lit(1), at), r"[^\p{L}\p{N}]", ""))
        new = char
        for pattern, alphabet in reversed(ALPHABETS):
            new = F.when(char.rlike(pattern), F.substring(F.lit(alphabet), _number(seed, place, len(alphabet)) + 1, F.lit(1))
                         ).otherwise(new)
        return new
    return F.array_join(F.transform(F.split(value, ""), other), "")


def _checked(number: Column) -> Column:
    """``number`` with its last digit set so that the digits pass the check for card numbers."""
    digits = F.reverse(F.split(F.regexp_replace(number, r"\D", ""), ""))
    total = F.aggregate(
        F.transform(digits, lambda d, at: F.when(at == 0, 0).when(at % 2 == 0, d.cast("int")).otherwise(
            F.floor(d.cast("int") / 5) + F.pmod(d.cast("int") * 2, F.lit(10))).cast("int")),
        F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(number, F.lit(1), F.length(number) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def _first_name(value: Column, role: Column, seed: Column, attempt: Column) -> Column:
    """A first name of the gender in ``role``. Each further attempt gives a name of one more part, so they never run out."""
    cyrillic = value.rlike("[А-Яа-я]")
    woman = (role == "given f") | ((role == "given u") & (_number(seed, 29, 2) == 0))

    def name_of(given: list[str]) -> Column:
        names = F.array(*map(F.lit, given))
        return F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda at: F.element_at(names, _number(seed, at, len(given)) + 1)), "-")

    made = F.coalesce(*(F.when((woman == F.lit(name.startswith("f"))) & (cyrillic == F.lit(name.endswith("cyrillic"))), name_of(given))
                        for name, given in FIRST_NAMES.items()))
    return F.when(value == F.upper(value), F.upper(made)).otherwise(made)


def surrogate(value: Column, kind: Column, seed: Column, role: Column, attempt: Column) -> Column:
    """The surrogate of an entity for a hash ``seed``. Email and network addresses lie in ranges nobody owns."""
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    return (F.when(kind == "email", F.concat(_refilled(F.regexp_extract(value, r"^(.*)\.", 1), seed), F.lit(".example")))
            .when(kind == "address", F.concat_ws(".", _number(seed, 0, 15) + 240, *(_number(seed, k, 256) for k in (1, 2, 3))))
            .when(kind == "secret", F.substring(F.concat(seed, seed), F.lit(1), F.length(value)))
            .when(kind == "card", _checked(F.concat(F.substring(value, 1, 1), _refilled(F.substring(
                value, F.lit(2), F.length(value)), seed))))
            .when(kind == "phone", F.concat(country, _refilled(F.substring(value, F.length(country) + 1, F.length(value)), seed)))
            .when(role.startswith("given"), _first_name(value, role, seed, attempt))
            .when(kind == "name", _refilled(value, seed)))


def _with_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entities`` (``value, kind, role, name, attempt``) with the surrogate ``made`` for each."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), "kind", "name", F.col("attempt").cast("string")), 512)
    return entities.withColumn("seed", seed).withColumn("made", surrogate(
        *map(F.col, ("value", "kind", "seed", "role", "attempt"))))


def _parts(mentions: DataFrame) -> DataFrame:
    """``mention, value, kind, role``: each mention of a person by the words of the name, any other as a whole.

    The role tells first names, with the gender by the title, from surnames; it is null without a title.
    """
    title = F.regexp_extract("value", f"^{TITLE}", 0)
    gender = F.when(title.rlike(rf"(?:^| )(?:{TITLES['f']})\b"), "f").when(title.rlike(rf"(?:^| )(?:{TITLES['m']})\b"), "m").otherwise("u")
    words = F.regexp_extract_all(F.substring("value", F.length(title) + 1, F.length("value")), F.lit(NAME), F.lit(0))
    role = F.when(title != "", F.concat(F.lit("given "), gender))
    names = F.transform(words, lambda word, at: F.struct(
        word.alias("value"), F.lit("name").alias("kind"),
        F.when((title != "") & (at == F.size(words) - 1), "surname").otherwise(role).alias("role")))
    whole = F.array(F.struct("value", "kind", F.lit(None).cast("string").alias("role")))
    return mentions.select(F.col("value").alias("mention"), F.explode(
        F.when(F.col("kind") == "person", names).otherwise(whole)).alias("part")).select("mention", "part.*")


def entity_surrogates(values: DataFrame, key: str) -> DataFrame:
    """``value, made``: a surrogate for each distinct entity in ``values``, different ones for different entities.

    What looks like no kind of entity is a name without its title.
    """
    mentions = values.select("value").distinct().withColumn("kind", F.coalesce(kind_of(F.col("value")), F.lit("person")))
    parts = settled(_parts(mentions).withColumn("name", canonical(F.col("value"), F.col("kind"))), "entities")
    names = parts.groupBy("kind", "name").agg(
        F.min("value").alias("value"), F.min("role").alias("role")).withColumn("attempt", F.lit(0))
    while True:
        made = settled(_with_surrogates(names, key).select(
            "kind", "name", "value", "role", "attempt", canonical(F.col("made"), F.col("kind")).alias("made")), "surrogates")
        shared = made.groupBy("kind", "made").agg(F.min("name").alias("first"))
        real = made.select("kind", F.col("name").alias("made"), F.lit(True).alias("real"))
        taken = (F.col("name") != F.col("first")) | F.coalesce("real", F.lit(False))
        tried = settled(made.join(shared, ["kind", "made"]).join(real, ["kind", "made"], "left").select(
            "kind", "name", "value", "role", "attempt", taken.alias("taken")), "surrogates")
        if not tried.where("taken").limit(1).count():
            break
        names = tried.withColumn("attempt", F.col("attempt") + F.col("taken").cast("int")).drop("taken")
    made = _with_surrogates(parts.drop("role").join(tried.select("kind", "name", "role", "attempt"), ["kind", "name"]), key)
    known = made.groupBy("mention", "kind").agg(F.map_from_entries(F.collect_set(F.struct("value", "made"))).alias("known"))
    between = F.split("mention", " ")
    return settled(known.select(F.col("mention").alias("value"), F.when(F.col("kind") == "name", F.array_join(
        F.transform(between, lambda word: F.coalesce(F.element_at("known", word), word)), " ")).otherwise(
        F.element_at("known", F.col("mention"))).alias("made")), "surrogates")


def replace_entities(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text_col`` replaced, and ``n_replaced``, how many there were.

    Equal entities get equal surrogates and different ones different surrogates, in all rows. Keep
    ``key`` secret; another key gives other surrogates.

    A null text stays null, and a text without personal data stays as it is. Rows may repeat an id or
    lack one. An empty table gives an empty result.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    docs = without(docs, ["n_replaced", FOUND, "__row", "__known", "__names"], (id_col, text_col))
    text = F.coalesce(F.col(text_col), F.lit(""))
    listed = docs.withColumn(FOUND, find_entities(text)).withColumns(
        {FOUND: F.col(f"{FOUND}.found"), "__names": F.col(f"{FOUND}.names")})
    clean = listed.where(F.size(FOUND) == 0)
    private = listed.where(F.size(FOUND) > 0).withColumn("__row", F.xxhash64(id_col, text_col))

    found = settled(private.select(F.col("__row").alias("row"), F.explode(FOUND).alias("value")).distinct(), "found")
    known = found.join(entity_surrogates(found, key), "value").groupBy(F.col("row").alias("__row")).agg(
        F.map_from_entries(F.collect_list(F.struct("value", "made"))).alias("__known"))
    made = F.transform(FOUND, lambda v: F.element_at("__known", v))
    named = F.split(text_col, F.concat(F.lit(f"{ENTITY}|"), "__names"), -1)
    between = F.when(F.col("__names").isNull(), F.split(text_col, ENTITY, -1)).otherwise(named)
    rewritten = F.array_join(F.zip_with(between, made, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    private = private.join(known, "__row").withColumn(text_col, rewritten)
    return (clean.select(*columns, F.lit(0).alias("n_replaced"))
            .union(private.select(*columns, F.size(FOUND).alias("n_replaced"))))
