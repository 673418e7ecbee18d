"""Finding and masking personal data, and words that give it away.

E-mail addresses, IP addresses, card and telephone numbers are found by pattern.
Each distinct value is a protected entity. A word beside an entity discloses it
if it hardly occurs without it: the measure is their pointwise mutual
information over the corpus, as a share of the entity's own information. At 1,
every document with the word has the entity too, so whoever reads the word knows
the entity although it is masked. Words from one threshold on are generalised to
a mark, from a higher one on removed.

What related values share, such as a mail domain, is an entity as well, which covers
values that occur only once. As it is far more common, only words that never occur
without it disclose it.

Everything runs as DataFrame expressions. Texts are read in place; what is
shuffled are document counts of word hashes, summed within each task before.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from ..operators.lineage import materialise
from ..session import work_dir
from .text import without


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, which matches are valid, and what
    related values share.

    The patterns take as much as they can without going back (``++``), and start
    only where a match may start, so that long runs of digits or letters
    without a match cost no more than others.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    shared: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return without(value, " ().+-")


def _first_digits(value: Column) -> Column:
    """The issuer of a card, or the country and area of a telephone."""
    return F.substring(_digits(value), 1, 6)


def _luhn(value: Column) -> Column:
    """Whether every second digit from the right, doubled and its digits added,
    makes the sum of all a multiple of ten."""
    digits = F.reverse(_digits(value))
    digit = lambda i: F.substring(digits, i, F.lit(1))
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda done, i: done + F.when(
        i % 2 == 1, digit(i)).otherwise(F.translate(digit(i), "0123456789", "0246813579")).cast("int"))
    return F.length(digits).between(13, 19) & (total % 10 == 0)


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda value: F.lit(True),
         lambda value: F.substring_index(value, "@", -1)),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
         lambda value: value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"),
         lambda value: F.substring_index(value, ".", 3)),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _luhn, _first_digits),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda value: F.length(_digits(value)).between(9, 15), _first_digits),
)
#: The kind of words that disclose an entity.
TERM = "term"
#: Characters on each side of an entity in which words are judged.
REACH = 60
#: A word of letters, their accents and digits that neither edge of the stretch cuts.
_WORD = r"(?<=[^\p{L}\p{M}\p{N}])[\p{L}\p{M}\p{N}]++(?=[^\p{L}\p{M}\p{N}])"
_SPAN = "array<struct<kind:int,start:int,end:int,value:string>>"
_MARKED = "array<struct<kind:int,start:int,end:int,mark:string>>"


def _matches(df: DataFrame, kind: int) -> DataFrame:
    """``df`` with the valid matches of one kind, as an array of spans.

    The pieces between the matches give their places.
    """
    found, between, own = F.col("found"), F.col("between"), KINDS[kind]
    sign = {"email": "@", "phone": "+"}.get(own.name)
    able = F.contains("text", F.lit(sign)) if sign else F.col("has digits")
    length = lambda pieces, n: F.aggregate(F.slice(pieces, F.lit(1), n), F.lit(0), lambda total, piece: total + F.length(piece))
    spans = F.transform(found, lambda value, i: F.struct(
        F.lit(kind).alias("kind"), (length(between, i + 1) + length(found, i)).alias("start"), value.alias("value")))
    spans = F.transform(F.filter(spans, lambda span: own.valid(span["value"])), lambda span: F.struct(
        span["kind"].alias("kind"), span["start"].alias("start"), (span["start"] + F.length(span["value"])).alias("end"), span["value"].alias("value")))
    return (df.withColumn("found", F.when(able, F.regexp_extract_all("text", F.lit(own.pattern), F.lit(0))).otherwise(F.array().cast("array<string>")))
              .withColumn("between", F.when(F.size(found) > 0, F.split("text", own.pattern, -1)).otherwise(F.array().cast("array<string>")))
              .withColumn(own.name, F.when(F.size(found) > 0, spans).otherwise(F.array().cast(_SPAN)))
              .drop("found", "between"))


def _rest(text: Column, spans: Column) -> Column:
    """``text`` between two blanks, with a blank for each character in a span."""
    order = F.sort_array(F.transform(spans, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"))))
    return F.aggregate(order, F.struct(F.lit(0).alias("at"), F.lit(" ").alias("done")), lambda state, span: F.struct(
        F.greatest(state["at"], span["end"]).alias("at"),
        F.concat(state["done"], F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0))),
                 F.repeat(F.lit(" "), span["end"] - F.greatest(state["at"], span["start"]))).alias("done")),
        lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text)), F.lit(" ")))


def _found_words(stretch: Column) -> Column:
    return F.regexp_extract_all(stretch, F.lit(_WORD), F.lit(0))


def _word_id(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _entities(span: Column) -> Column:
    """The entities a span belongs to: its own value, and what it shares with
    others; each as a hash and whether it is shared."""
    value = F.lower(span["value"])
    shared = F.coalesce(*(F.when(span["kind"] == i, kind.shared(value)) for i, kind in enumerate(KINDS)))
    entity = lambda part, is_shared: F.struct(F.xxhash64(span["kind"], part).alias("entity"), F.lit(is_shared).alias("shared"))
    return F.array(entity(value, False), entity(shared, True))


def _neighbours(df: DataFrame) -> DataFrame:
    """One row for each word near a span: doc_id, text_id, entity, shared, word and
    context (a hash of the stretch it was found in)."""
    near = df.where(F.size("spans") > 0).select("doc_id", "text_id", "text", "rest", F.explode("spans").alias("span"))
    cut = lambda text, start, end: F.substring(text, F.greatest(start, F.lit(-1)) + 2, end - F.greatest(start, F.lit(-1)))
    side = lambda start, end: F.struct(F.xxhash64(cut(F.concat(F.lit(" "), "text", F.lit(" ")), start, end)).alias("context"),
                                       cut(F.col("rest"), start, end).alias("part"))
    start, end = F.col("span.start"), F.col("span.end")
    return (near.select("doc_id", "text_id", _entities(F.col("span")).alias("entities"),
                        F.explode(F.array(side(start - REACH, start + 1), side(end - 1, end + REACH))).alias("side"))
                .select("doc_id", "text_id", "entities", "side.context", F.explode(F.transform(_found_words(F.col("side.part")), _word_id)).alias("word"))
                .select("doc_id", "text_id", F.inline("entities"), "context", "word"))


def _places(rest: Column, terms: Column, remove_at: float) -> Column:
    """The spans of all words of ``rest`` that ``terms`` maps to a disclosure."""
    pieces = F.zip_with(F.split(rest, _WORD, -1), _found_words(rest), lambda gap, word: F.struct(
        F.length(gap).alias("gap"), F.coalesce(F.length(word), F.lit(0)).alias("n"), F.element_at(terms, _word_id(word)).alias("disclosure")))
    span = lambda start, piece: F.struct(F.lit(len(KINDS)).alias("kind"), start.alias("start"), (start + piece["n"]).alias("end"),
                                         F.when(piece["disclosure"] >= remove_at, F.lit("")).otherwise(F.lit("[TERM]")).alias("mark"))
    return F.aggregate(pieces, F.struct(F.lit(-1).alias("at"), F.array().cast(_MARKED).alias("spans")), lambda state, piece: F.struct(
        (state["at"] + piece["gap"] + piece["n"]).alias("at"),
        F.when(piece["disclosure"].isNull(), state["spans"])
         .otherwise(F.concat(state["spans"], F.array(span(state["at"] + piece["gap"], piece)))).alias("spans")), lambda state: state["spans"])


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table of its own, so that Spark knows its size when it plans joins."""
    path = work_dir(df.sparkSession, "disclosing")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def find_personal_data(docs: DataFrame, generalise_at: float = 0.8, remove_at: float = 0.95, least_contexts: int = 3) -> DataFrame:
    """The spans of personal data in each text, one row per row of ``docs``.

    Columns: doc_id, text_id (a hash of the text) and spans, an array of (kind,
    start, end, mark) in order of kind and place; places count characters from 0
    and ``end`` is exclusive. Kinds are numbered as in ``KINDS``; disclosing
    words come last. Matches of one kind do not overlap, those of different kinds
    may. A word counts as disclosing if it stands beside the entity in at least
    ``least_contexts`` different surroundings, so copies of one passage prove
    nothing. It is then marked wherever it stands, also far from the entity and
    in texts without it. A null text counts as empty and has no spans. Rows that
    repeat a doc_id and text are one document, so loading a table twice changes
    nothing.
    """
    df = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    if df.groupBy("doc_id", "text_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
        return _find(df, generalise_at, remove_at, least_contexts)
    found = _find(df.dropDuplicates(["doc_id", "text_id"]), generalise_at, remove_at, least_contexts)
    found = found.withColumnsRenamed({"doc_id": "in_doc", "text_id": "in_text"})
    return (df.select("doc_id", "text_id").join(found, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_id") == F.col("in_text")))
              .select("doc_id", "text_id", "spans"))


def _find(df: DataFrame, generalise_at: float, remove_at: float, least_contexts: int) -> DataFrame:
    """As ``find_personal_data``, for rows that differ in doc_id or text."""
    df = df.withColumn("has digits", F.col("text").rlike("[0-9]"))
    for kind in range(len(KINDS)):
        df = _matches(df, kind)
    df = df.withColumn("spans", F.concat(*(F.col(kind.name) for kind in KINDS)))
    df = df.withColumn("rest", _rest(F.col("text"), F.col("spans")))
    neighbours = materialise(_neighbours(df))

    # In how many documents each word and each entity occur, and both together.
    words = df.select("doc_id", "text_id", F.explode(F.array_distinct(F.transform(_found_words(F.col("rest")), _word_id))).alias("word"))
    of_words = words.groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    entities = df.select("doc_id", "text_id", F.explode("spans").alias("span")).select(
        "doc_id", "text_id", F.inline(_entities(F.col("span")))).distinct()
    of_entities = entities.groupBy("entity", "shared").agg(F.count(F.lit(1)).alias("n_entity"))
    n = F.lit(float(max(2, df.count())))
    both = (neighbours.groupBy("entity", "shared", "word")
                      .agg(F.count_distinct("context").alias("n_contexts"), F.count_distinct("doc_id", "text_id").alias("n_both"))
                      .where(F.col("n_contexts") >= least_contexts))
    information = F.log(n / F.col("n_entity"))
    share = F.log(n * F.col("n_both") / (F.col("n_entity") * F.col("n_word")))
    enough = (F.col("disclosure") >= generalise_at) & (~F.col("shared") | (F.col("n_both") == F.col("n_word")))
    disclosing = _written(both.join(of_words, "word").join(of_entities, ["entity", "shared"])
                              .withColumn("disclosure", F.when(information > 0, share / information).otherwise(F.lit(0.0)))
                              .where(enough).groupBy("word").agg(F.max("disclosure").alias("disclosure")))
    terms = (words.join(disclosing, "word")
                  .groupBy(F.col("doc_id").alias("in_doc"), F.col("text_id").alias("in_text"))
                  .agg(F.map_from_entries(F.collect_set(F.struct("word", "disclosure"))).alias("terms")))
    marks = F.array(*(F.lit(f"[{kind.name.upper()}]") for kind in KINDS))
    base = df.select("doc_id", "text_id", "rest", F.transform("spans", lambda span: F.struct(
        span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), F.element_at(marks, span["kind"] + 1).alias("mark"))).alias("base"))
    return (base.join(terms, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_id") == F.col("in_text")), "left")
                .select("doc_id", "text_id", F.when(F.col("terms").isNull(), F.col("base")).otherwise(
                    F.concat("base", _places(F.col("rest"), F.col("terms"), remove_at))).alias("spans")))


def span_report(found: DataFrame) -> DataFrame:
    """Counts and places of what ``find_personal_data`` returned.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (of the spans
    found by pattern) and spans (all of them), both as kind:start:end joined by
    commas.
    """
    names = F.array(*(F.lit(name) for name in (*(kind.name for kind in KINDS), TERM)))
    written = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.element_at(names, span["kind"] + 1), span["start"].cast("string"), span["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(i).alias(f"n_{kind.name}") for i, kind in enumerate(KINDS)),
                        F.sha2(written(F.filter("spans", lambda span: span["kind"] < len(KINDS))), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def sanitise(docs: DataFrame, **thresholds: float) -> DataFrame:
    """``docs`` with personal data masked and disclosing words generalised or
    removed. Where spans overlap, the first is marked and the rest taken out.
    Rows, their other columns and null texts stay as they are."""
    found = (find_personal_data(docs.select("doc_id", "text"), **thresholds).where(F.size("spans") > 0)
             .groupBy(F.col("doc_id").alias("in_doc"), F.col("text_id").alias("in_text"))
             .agg(F.first("spans").alias("found spans")))
    text = F.col("row.text")
    order = F.sort_array(F.transform("found spans", lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), span["mark"].alias("mark"))))
    masked = F.aggregate(order, F.struct(F.lit(0).alias("at"), F.lit("").alias("done")), lambda state, span: F.struct(
        F.greatest(state["at"], span["end"]).alias("at"),
        F.when(span["start"] < state["at"], state["done"]).otherwise(F.concat(
            state["done"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), span["mark"])).alias("done")),
        lambda state: F.concat(state["done"], F.substring(text, state["at"] + 1, F.length(text))))
    # As one struct, the columns of ``docs`` may have any names.
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(found, F.col("row.doc_id").cast("long").eqNullSafe(F.col("in_doc")) & (F.xxhash64(text) == F.col("in_text")), "left")
    return joined.select(F.when(F.col("found spans").isNull(), F.col("row")).otherwise(F.col("row").withField("text", masked)).alias("row")).select("row.*")
