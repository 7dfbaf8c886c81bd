"""Secret scan: a random forest tells secrets from other long strings, in DataFrame functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segwise.session import run_folder, write_table

#: Findings of each label that the forest is trained on, at most, chosen by a hash.
MAX_EXAMPLES = 20_000
#: Words in the dictionary: those that stand in most findings and beside them.
DICTIONARY_WORDS = 1_000
#: Names that credentials are assigned to, up to where the value or its quote begins.
_NAME = r"(?i:password|passwd|pwd|secret|token|api_?key)[\"']?\s*(?::=|=>|[=:](?![=:>]))"
_VALUE = r"(?:\"[^\"\r\n]+(?=\")|'[^'\r\n]+(?=')|[\"']?[^\s\"']*[^\s\"'.,;)\]}])"
_ASSIGNMENT = rf"{_NAME}[ \t]*{_VALUE}"
#: Any value of such a name, or at least 16 letters, digits and joining marks with a digit among the first 40.
_STRING = r"[A-Za-z0-9_+/.-]"
_LONG = rf"(?<!{_STRING})(?=[A-Za-z_+/.-]{{0,39}}[0-9])(?!{_STRING}*{_ASSIGNMENT}){_STRING}{{16,}}"
CANDIDATE = rf"(?:{_ASSIGNMENT}|{_LONG})"
#: The value at the end of a text that ends with an assignment.
_LAST_VALUE = rf"{_NAME}[ \t]*(?:\"(?=[^\"\r\n]+\z)|'(?=[^'\r\n]+\z)|(?=[^\s\"']+\z))([^\r\n]+)\z"
_CONTEXT = 40

#: How credentials are written whose issuer fixes a format, and what stands before one that is assigned.
KNOWN_FORMAT = r"^(AKIA[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{36}|sk_live_[A-Za-z0-9]{24,}|AIza[A-Za-z0-9_-]{35})$"
ASSIGNED = rf"{_NAME}\s*[\"']?$"
#: A word of prose or a name in code, where it stands after a space and without quotes.
_PLAIN_WORD = r"^[A-Za-z_.]+[(\[]?$"


def findings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, found, before, after): every assigned value and long string with digits, from character ``start`` on (from 0).

    Texts are cut after each candidate, so a piece begins where the one before
    ends; only a piece's length and ends are moved. Null and empty texts have
    no findings. Findings of rows that repeat an id follow one another.
    """
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(rf"(?s).*?(?:{CANDIDATE}|\z)"), F.lit(0))
    cut = docs.where(F.col(text_col).rlike(CANDIDATE)).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.posexplode(pieces).alias("nth", "piece")
    )
    value, long = F.regexp_extract("piece", _LAST_VALUE, 1), F.regexp_extract("piece", rf"{_STRING}{{16,}}\z", 0)
    ends = cut.withColumn("found", F.when(value != "", value).otherwise(long)).select(
        "id", "text_key", "nth", F.char_length("piece").alias("size"), "found", F.substring("piece", 1, _CONTEXT).alias("head"),
        F.expr(f"right(left(piece, char_length(piece) - char_length(found)), {_CONTEXT})").alias("before"),
    )
    text = Window.partitionBy("id", "text_key").orderBy("nth")
    placed = ends.withColumns({"end": F.sum("size").over(text), "after": F.coalesce(F.lead("head").over(text), F.lit(""))})
    return placed.where("found <> ''").select("id", (F.col("end") - F.char_length("found")).alias("start"), "found", "before", "after")


def likely_secret(found: Column, before: Column) -> Column:
    """Label of a finding by its format or by the name that it is assigned to."""
    plain = found.rlike(_PLAIN_WORD) & before.rlike(r"\s$")
    return (found.rlike(KNOWN_FORMAT) | (before.rlike(ASSIGNED) & ~plain)).cast("double")


def _features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    """What the forest sees of a finding: the string itself is not part of it."""
    string, size = F.col("found"), F.char_length("found")
    words = F.regexp_extract_all(F.lower(string), F.lit("[a-z]{4,}"), F.lit(0))
    known = F.filter(words, lambda w: F.array_contains(F.array(*map(F.lit, dictionary)).cast("array<string>"), w))
    last = F.regexp_extract(F.lower("before"), r"([a-z]+)[^a-z]*$", 1)
    turn = "(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]|(?<=[A-Z])[a-z]"
    return found.withColumns(
        {
            "length": size.cast("double"),
            "transitions": F.regexp_count(string, F.lit(turn)) / size,
            "digits": F.regexp_count(string, F.lit("[0-9]")) / size,
            "capitals": F.regexp_count(string, F.lit("[A-Z]")) / size,
            "dictionary": F.char_length(F.array_join(known, "")) / size,
            "path": (F.regexp_count(string, F.lit("[/.]")) + F.col("before").rlike("[@/]$").cast("int")).cast("double"),
            "assigned": F.col("before").rlike("[=:][\"'\\s]*$").cast("double"),
            "quoted": F.col("before").rlike("[\"']$").cast("double"),
            "signs": F.regexp_count(string, F.lit("[^A-Za-z0-9]")) / size,
            "word_before": last,
            "word_after": F.regexp_extract(F.lower("after"), r"^[^a-z]*([a-z]+)", 1),
        }
    )


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", labelled: DataFrame | None = None) -> DataFrame:
    """One row per finding: id, start, found, score, is_secret.

    ``labelled`` (found, before, after, label) trains the forest; without it,
    findings are labelled by known formats and by the names they are assigned
    to. Both labels are sampled on their own, so rare secrets are always among
    the examples, and weigh as much as in the whole table. The forest sees length, changes between kinds of characters, the part
    made of dictionary words, path marks and the words beside a finding, so it
    also finds secrets of unknown formats and drops look-alikes. If all labels
    are equal there is nothing to learn, and the score is that label. Without
    findings there are no rows.
    """
    found = write_table(findings(docs, id_col, text_col), run_folder(docs.sparkSession, "findings"))
    near = F.lower(F.concat_ws(" ", "before", "found", "after"))
    words = found.select(F.explode(F.regexp_extract_all(near, F.lit("[a-z]{4,}"), F.lit(0))).alias("word")).groupBy("word").count()
    dictionary = [r.word for r in words.where("count >= 5").orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect()]

    if labelled is None:
        labelled = found.withColumn("label", likely_secret(F.col("found"), F.col("before")))
    counts = {r.label: r["count"] for r in labelled.where("label IS NOT NULL").groupBy("label").count().collect()}
    features = _features(found, dictionary)
    if len(counts) < 2:
        scored = features.withColumn("score", F.lit(float(max(counts, default=0))))
    else:
        chosen = [
            labelled.where(F.col("label") == label).orderBy(F.xxhash64("found", "before", "after")).limit(MAX_EXAMPLES)
            .withColumn("weight", F.lit(max(1.0, n / MAX_EXAMPLES)))
            for label, n in sorted(counts.items())
        ]
        examples = write_table(_features(reduce(DataFrame.unionByName, chosen), dictionary), run_folder(docs.sparkSession, "secret_examples"))
        hasher = FeatureHasher(inputCols=["word_before", "word_after"], outputCol="words", numFeatures=64)
        columns = ["length", "transitions", "digits", "capitals", "dictionary", "path", "assigned", "quoted", "signs", "words"]
        forest = RandomForestClassifier(numTrees=20, maxDepth=8, seed=7, weightCol="weight")
        model = Pipeline(stages=[hasher, VectorAssembler(inputCols=columns, outputCol="features"), forest]).fit(examples)
        scored = model.transform(features).withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        F.col("id").alias(id_col), "start", "found", "score", (F.col("score") >= 0.5).alias("is_secret")
    )


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with all rows and columns, each secret in a text replaced by ``mark``.

    Long secrets are replaced wherever the text repeats them, short ones only
    where they were found, as they can be common words.
    """
    secrets = scan_secrets(docs, id_col, text_col).where("is_secret").groupBy(F.col(id_col).alias("_id"))
    last_first = F.sort_array(F.collect_set(F.struct(F.col("start").cast("int").alias("start"), "found")), asc=False)
    joined = docs.join(secrets.agg(last_first.alias("_secrets")).hint("merge"), docs[id_col].eqNullSafe(F.col("_id")), "left")

    def hide(text: Column, s: Column) -> Column:
        size = F.char_length(s["found"])
        hidden = F.concat(F.left(text, s["start"]), F.lit(mark), F.substr(text, s["start"] + size + 1))
        return F.when(F.substr(text, s["start"] + 1, size) == s["found"], hidden).otherwise(text)

    longest_first = F.sort_array(
        F.transform(F.filter("_secrets", lambda s: F.char_length(s["found"]) >= 16), lambda s: F.struct(F.char_length(s["found"]).alias("size"), s["found"].alias("found"))),
        asc=False,
    )
    clean = F.reduce("_secrets", docs[text_col], hide)
    clean = F.reduce(longest_first, clean, lambda text, s: F.replace(text, s["found"], F.lit(mark)))
    cleaned = F.when(F.col("_secrets").isNull(), docs[text_col]).otherwise(clean)
    return joined.select(*(cleaned.alias(c) if c == text_col else docs[c] for c in docs.columns))
