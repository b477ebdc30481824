"""Personal data and the terms that give it away.

Email addresses, IP addresses, payment cards and phone numbers are found by pattern. All words
of a document that holds one are judged by what the whole corpus says: how much a term tells
about an entity is the pointwise mutual information of the two, as a share of the information
in the entity itself. Terms above a threshold are findings too, and sanitising replaces them
by a general word. Everything is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snowline.llm.shared import stored

# Each pattern begins only where its first run of characters begins, so that a long run is
# read once. A card's digits may have one space or dash between them; 13 is the least number.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
TERM = "term"
# Marks belong to their letters. A block goes on to the end of its last word.
WORD = r"[\p{L}\p{M}]++"
BLOCK = r"(?s).{1,2000}+[\p{L}\p{M}]*+"
DISCLOSURE = 0.5  # share of an entity's information that a term may give away
REPLACEMENTS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", TERM: "[TERM]"}


def places(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as structs of start, end (characters) and value.

    The text between matches gives their places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    span = "struct<start:int,end:int,value:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("out"))

    def add(state: Column, item: Column) -> Column:
        begin = state["at"] + F.char_length(item["gap"])
        end = begin + F.char_length(item["value"])
        return F.struct(end.alias("at"), F.array_append(state["out"], F.struct(begin.alias("start"), end.alias("end"), item["value"].alias("value"))).alias("out"))

    items = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.when(F.size(found) > 0, F.aggregate(items, start, add, lambda state: state["out"])).otherwise(F.array().cast(f"array<{span}>"))


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    reverse = F.reverse(digits)

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(reverse, at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^([0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(digits).between(13, 19) & luhn(digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def entities(text: Column) -> Column:
    """Valid entities by kind as listed, then place: structs of kind, start, end and value."""
    one = lambda kind: F.transform(
        F.when(F.contains(text, F.lit(HINTS[kind])), F.filter(places(text, PATTERNS[kind]), lambda m: valid(kind, m["value"]))),
        lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")),
    )
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
    return F.concat(*[F.coalesce(one(kind), empty) for kind in PATTERNS])


def words_apart(text: Column, found: Column) -> Column:
    """Every word outside the entities: structs of term, start and end.

    The text is read in blocks that end between words, so that time grows with its length.
    """
    word = "struct<term:string,start:int,end:int>"
    meets = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    blocks = F.transform(places(text, BLOCK), lambda b: F.struct(b["start"].alias("start"), b["value"].alias("value"), F.filter(found, lambda e: meets(e, b)).alias("found")))

    def apart(block: Column) -> Column:
        words = F.transform(places(block["value"], WORD), lambda w: F.struct(F.lower(w["value"]).alias("term"), (w["start"] + block["start"]).alias("start"), (w["end"] + block["start"]).alias("end")))
        return F.filter(words, lambda w: ~F.exists(block["found"], lambda e: meets(e, w)))

    return F.when(F.size(found) > 0, F.flatten(F.transform(blocks, apart))).otherwise(F.array().cast(f"array<{word}>"))


def telling_terms(found: DataFrame, docs: DataFrame, text: str = "text") -> DataFrame:
    """(text_hash, terms): places of the terms that give away more than ``DISCLOSURE`` of an entity in the same text.

    Entities and terms meet in a document, wherever they stand in it. Every entity is judged:
    beside one that occurs once, terms are telling that fewer documents hold than the square
    root of their number, so in a small collection most words are. Entities that occur in the
    same documents have the same counts and are judged as one group.
    """
    values = F.array_distinct(F.transform("base", lambda e: F.lower(e["value"])))
    texts = found.where(F.size("base") > 0).groupBy("text_hash").agg(F.first(values).alias("entities"), F.first("words").alias("words"), F.count("*").alias("copies"))
    texts = stored(texts, "texts")
    held = texts.select("text_hash", "copies", F.explode("entities").alias("entity"))
    groups = held.groupBy("entity").agg(F.sum("copies").alias("n_entity"), F.sum(F.col("text_hash").cast("decimal(20,0)")).alias("group"))
    held = held.join(groups, "entity").select("text_hash", "group", "n_entity").distinct()
    met = texts.select("text_hash", "copies", F.array_distinct("words.term").alias("terms")).join(held, "text_hash")
    met = met.select("group", "n_entity", "copies", F.explode("terms").alias("term")).groupBy("group", "n_entity", "term").agg(F.sum("copies").alias("n_both"))
    common = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    total = docs.agg(F.greatest(F.count("*"), F.lit(2)).alias("n"))
    share = lambda n: F.least(F.col(n) / F.col("n"), F.lit(1.0))
    information = F.log(share("n_both") / (share("n_entity") * share("n_term")))
    telling = met.join(common, "term").join(F.broadcast(total)).where(information > DISCLOSURE * -F.log(share("n_entity"))).select("group", "n_entity", "term")
    near = texts.select("text_hash", "words").join(held, "text_hash").select("text_hash", "group", "n_entity", F.explode("words").alias("w")).select("text_hash", "group", "n_entity", "w.*")
    return near.join(telling, ["group", "n_entity", "term"]).groupBy("text_hash").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("terms"))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text_hash, base, terms) for every row: entities, and terms that give one away.

    ``text_hash`` tells rows apart that share an id. A null text is empty. ``terms`` holds
    (start, end) in order.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    found = docs.withColumn("base", entities(F.col("text")))
    found = stored(found.select("doc_id", F.xxhash64("text").alias("text_hash"), "base", words_apart(F.col("text"), F.col("base")).alias("words")), "entities")
    joined = found.drop("words").join(telling_terms(found, docs), "text_hash", "left")
    return joined.select("doc_id", "text_hash", "base", F.coalesce("terms", F.array().cast("array<struct<start:int,end:int>>")).alias("terms"))


def span_list(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def all_spans(base: Column, terms: Column) -> Column:
    """Entities without their values, then terms, as structs of kind, start and end."""
    plain = lambda s, kind: F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    return F.concat(F.transform(base, lambda s: plain(s, s["kind"])), F.transform(terms, lambda s: plain(s, F.lit(TERM))))


def replace_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind's general word; of overlapping spans the first counts."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    label = lambda kind: F.coalesce(*[F.when(kind == k, F.lit(v)) for k, v in REPLACEMENTS.items()])

    def add(state: Column, s: Column) -> Column:
        apart = s["start"] >= state["at"]
        piece = F.concat(F.substring(text, state["at"] + 1, s["start"] - state["at"]), label(s["kind"]))
        return F.struct(F.when(apart, s["end"]).otherwise(F.greatest(state["at"], s["end"])).alias("at"), F.when(apart, F.concat(state["out"], piece)).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(ordered, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and the terms that give it away replaced in ``text``.

    Rows without findings, null texts included, stay as they are.
    """
    found = find_personal_data(docs).where((F.size("base") > 0) | (F.size("terms") > 0))
    found = found.select(F.col("doc_id").alias("found in"), F.col("text_hash").alias("found text"), all_spans(F.col("base"), F.col("terms")).alias("found spans")).dropDuplicates(["found in", "found text"])
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("found in")) & (F.xxhash64(F.coalesce(F.col("text"), F.lit(""))) == F.col("found text"))
    joined = docs.join(found, same, "left")
    text = F.when(F.col("found spans").isNull(), F.col("text")).otherwise(replace_spans(F.col("text"), F.col("found spans")))
    return joined.withColumn("text", text).select(docs.columns)
