"""Find credentials in texts and drop false positives with a random forest.

Every value assigned to the name of a credential is a candidate, and so is any long
run of letters, digits and a few signs that holds a digit. Where the text around it settles what it is (a value assigned to the name
of a credential, a plain number, part of a path), the candidate is a labelled
finding. A forest learns from these how credentials look and judges all
candidates by their length, kinds of characters and changes between them, dictionary
words in them, path signs and neighbouring words. Everything runs as Spark
expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Separates candidates from the text around them; the text's own ones are kept as a character that Unicode leaves to programs.
MARK, KEPT = "\u0001", "\ufdd0"
#: Characters from which a run is a candidate by itself.
LONG = 16
#: Names that credentials are assigned to.
NAMES = "token|secret|passw(?:or)?d|passphrase|pwd|(?:api|access|private|secret)_?-?key|credential|auth|bearer"
ASSIGN = rf"(?i:{NAMES})\\?[\"']?\h*[=:](?!:)=*+>?"
ASSIGNED = rf"{ASSIGN}\s*\\?[\"']?$"
#: What quotes hold, by the kind of opening quote.
QUOTED = (
    r"(?<=[^\\]\")(?:[^\"\\\r\n]|\\.)++(?=\")", r"(?<=[^\\]')(?:[^'\\\r\n]|\\.)++(?=')", r"(?<=\\[\"'])[^\"'\\\r\n]++(?=\\[\"'])",
)
#: Without quotes a value ends before white space, closing punctuation and the next setting.
CLOSING, SETTING = ",;.)\\]}>\"'`", r"[;&,]\h*[\"']?[\w.-]++[\"']?\h*[=:]"
#: A run of closing punctuation is looked at once, as a whole, so that long runs take no longer than other text.
BARE = (
    rf"(?!\\?[\"'])(?:(?!{SETTING})[^\s{CLOSING}]"
    rf"|(?![{CLOSING}]*+(?:\s|$))(?:(?!{SETTING})[{CLOSING}])++)++"
)
RUN = rf"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?:(?!{ASSIGN}\h*\S)[A-Za-z0-9+/_=-]){{{LONG},}}+"
CANDIDATE = rf"({ASSIGN}\h*\\?[\"']?)({'|'.join(QUOTED)}|{BARE})|({RUN})"
#: What stands where a credential would: constants, placeholders, masks and sentences; without quotes also calls and look-ups.
STAND_IN = (
    r"(?i)^(?:null|none|nil|undefined|true|false|yes|no|required|optional|string|hidden|redacted|change_?me|your[_ -].*"
    r"|\$\{.*|(?-i:\$[A-Z_]+)|<.*|\{\{.*|([*x.])\1{2,}|(?:\S++\s++){7}.*)$"
)
LOOK_UP = r"^[A-Za-z_][\w.]*[(\[]"
#: Words that identifiers, addresses and file names are made of.
DICTIONARY = (
    "account", "archive", "article", "assets", "build", "category", "config", "content", "data", "default", "document", "download",
    "example", "file", "forum", "home", "image", "index", "item", "library", "list", "mail", "message", "module", "name", "news",
    "number", "order", "page", "photo", "post", "product", "project", "release", "report", "sample", "search", "section", "server",
    "static", "test", "thread", "topic", "update", "upload", "user", "value", "version", "video",
)
#: Characters of text kept on each side of a candidate.
AROUND = 40
#: Most labelled findings that the forest is fitted on.
SAMPLE_ROWS = 20_000
FEATURES = (
    "length", "changes", "digits", "capitals", "signs", "dictionary", "slashes", "dots_around", "assigned", "quoted", "named_before", "named_after",
    "stands_in",
)


def _cut(text: Column) -> Column:
    """The text in pieces, of which every second one is a candidate."""
    return F.split(F.regexp_replace(F.translate(text, MARK, KEPT), CANDIDATE, f"$1{MARK}$2$3{MARK}"), MARK)


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate with its place among the document's candidates and the text around it."""
    cut = docs.filter(F.col("text").rlike(CANDIDATE)).select("doc_id", _cut(F.col("text")).alias("cut"))
    each = F.transform(
        F.sequence(F.lit(1), F.size("cut") - 1, F.lit(2)),
        lambda i: F.struct(
            ((i + 1) / 2).cast("int").alias("place"), F.get("cut", i).alias("value"),
            F.substring(F.get("cut", i - 1), -AROUND, AROUND).alias("before"), F.substring(F.get("cut", i + 1), 1, AROUND).alias("after"),
        ),
    )
    return cut.select("doc_id", F.inline(each))


def _share(pattern: str) -> Column:
    """Part of the value's characters that a pattern matches."""
    return 1 - F.length(F.regexp_replace("value", pattern, "")) / F.length("value")


def with_features(found: DataFrame) -> DataFrame:
    """Add what the forest looks at."""
    before, after = F.col("before"), F.col("after")
    features = {
        "length": F.length("value").cast("double"),
        "changes": F.regexp_count("value", F.lit(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])|[a-z](?=[A-Z])")) / F.length("value"),
        "digits": _share("[0-9]"),
        "capitals": _share("[A-Z]"),
        "signs": _share("[^A-Za-z0-9]"),
        "dictionary": _share(f"(?i)({'|'.join(DICTIONARY)})"),
        "slashes": _share("[/_-]"),
        "dots_around": (before.rlike(r"[.@/\\]$") | after.rlike(r"^[.@/\\]\w")).cast("double"),
        "assigned": before.rlike(r"[=:]>?\s*\\?[\"']?$").cast("double"),
        "quoted": (before.rlike("[\"']$") & after.rlike("^[\"']")).cast("double"),
        "named_before": before.rlike(f"(?i)({NAMES})").cast("double"),
        "named_after": after.rlike(f"(?i)({NAMES})").cast("double"),
        "stands_in": (F.col("value").rlike(STAND_IN) | (F.col("value").rlike(LOOK_UP) & ~before.rlike("[\"']$"))).cast("double"),
    }
    return found.withColumns(features)


def label_findings(found: DataFrame) -> DataFrame:
    """Findings whose surroundings settle them, with ``label`` 1 for credentials and 0 for others."""
    path = F.col("before").rlike(r"[/\\.@]$") | F.col("value").rlike("/.*/")
    assigned = F.when(F.col("before").rlike(ASSIGNED), 1 - F.col("stands_in"))
    other = F.when(F.col("value").rlike("^[0-9]+$") | path | (F.col("dictionary") > 0.5), 0.0)
    return found.withColumn("label", F.coalesce(assigned, other)).filter("label is not null")


def training_sample(labelled: DataFrame) -> DataFrame:
    """At most half of ``SAMPLE_ROWS`` findings of each label, chosen by a hash of where they stand, with a ``weight``.

    Equal findings are chosen one by one, not as a block. Weights give both labels the
    same say, however many findings each has.
    """
    place = F.xxhash64("doc_id", "place", "value", "before", "after")
    parts = [labelled.filter(F.col("label") == kind).orderBy(place).limit(SAMPLE_ROWS // 2) for kind in (0.0, 1.0)]
    sample = reduce(DataFrame.unionByName, [p.select("label", *FEATURES) for p in parts]).checkpoint()
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    weight = reduce(lambda rest, k: F.when(F.col("label") == k, sum(counts.values()) / len(counts) / counts[k]).otherwise(rest), counts, F.lit(1.0))
    return sample.withColumn("weight", weight)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Credentials in ``docs`` (``doc_id``, ``text``) that the forest takes for real.

    ``labelled`` has findings with the columns of :func:`with_features` and
    ``label``; without it they are taken from ``docs``. The forest is fitted on their
    :func:`training_sample`. Returns ``doc_id``, ``place``
    (number among the document's candidates), ``value``, ``before``, ``after`` and
    ``probability``. Null and empty texts have none. If the labelled findings are
    all of one kind there is nothing to tell apart, and all candidates share that kind.
    """
    found = with_features(candidates(docs)).checkpoint()
    labelled = label_findings(found) if labelled is None else labelled
    sample = training_sample(labelled)
    kinds = {r.label for r in sample.select("label").distinct().collect()}
    kept = ["doc_id", "place", "value", "before", "after"]
    if len(kinds) < 2:
        return found.select(*kept, F.lit(1.0 if 1.0 in kinds else 0.0).alias("probability")).filter("probability > 0.5")
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(weightCol="weight", numTrees=20, maxDepth=6, seed=3, featureSubsetStrategy="sqrt").fit(assembler.transform(sample))
    judged = forest.transform(assembler.transform(found)).select(*kept, vector_to_array("probability")[1].alias("probability"))
    return judged.filter("probability > 0.5")


def redact(docs: DataFrame, secrets: DataFrame, by: str = "[secret]") -> DataFrame:
    """``docs`` with the found values in ``text`` replaced; other rows and columns stay as they are.

    Values of ``LONG`` characters or more are replaced wherever the document repeats
    them, shorter ones, which may be common words, only where they are candidates.
    Documents without an id share what was found in any of them.
    """
    values = secrets.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("value").alias("_values"))
    pieces = F.transform(_cut(F.col("text")), lambda p, i: F.when((i % 2 == 1) & F.array_contains("_values", p), F.lit(by)).otherwise(p))
    joined = F.array_join(pieces, "")
    masked = F.when(F.contains("text", F.lit(MARK)), F.translate(joined, KEPT, MARK)).otherwise(joined)
    long = F.array_sort(F.filter("_values", lambda v: F.length(v) >= LONG), lambda a, b: F.length(b) - F.length(a))
    clean = F.aggregate(long, masked, lambda t, v: F.replace(t, v, F.lit(by)))
    found = docs.join(values, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
    return found.withColumn("text", F.when(F.col("_values").isNull(), F.col("text")).otherwise(clean)).select(*docs.columns)
