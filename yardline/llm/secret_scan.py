"""Find credentials left in texts, with false positives removed by a random forest.

Any long run of letters and digits is a candidate, and so is any value assigned to a
credential's name, whatever its length and symbols. A forest trained on labelled
findings decides by its length, its changes between letters, digits and cases, how much
of it dictionary words cover, whether it is part of a path, and the words beside it.
Candidates are found, measured and judged within their own row by built-in
expressions, so nothing is shuffled.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.corpus import lowest_draws, read_table
from yardline.llm.secret_examples import labelled_examples
from yardline.session import cut_lineage

SYMBOLS = "A-Za-z0-9+/_-"
LONG = 16
NEAR_CHARS = 40
SLICE = 256
MASK = "[SECRET]"

# Words that stand for a value or name it, rather than being random.
DICTIONARY = ("example", "sample", "test", "dummy", "placeholder", "your", "here", "secret", "token", "password",
              "key", "user", "name", "value", "config", "default", "image", "file", "data", "index", "version",
              "the", "and", "ing", "tion", "ment", "ver", "ent", "ion", "que")
# Pairs of letters that are common in words and rare in random strings.
COMMON_PAIRS = "th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|of|ed|is|it|al|ar|st|to|nt|ng|se|ha|as|ou|io|le|ve|co|me|de|hi|ri|ro|ic|ne|ea"
CREDENTIAL_WORDS = r"(?i)(token|secret|passw|pwd|api.?key|access.?key|auth|bearer|credential)"
OTHER_WORDS = r"(?i)(sha\d*|md5|commit|digest|checksum|hash|uuid|isbn|card|phone|order|invoice)\W*$"
KNOWN_FORMATS = (r"(?<![A-Za-z0-9])(AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abpr]-[A-Za-z0-9-]{10,}"
                 r"|glpat-[A-Za-z0-9_-]{20})(?![A-Za-z0-9])")
ASSIGNED = r"[=:]>?\s*[\"']?$"

RUN = rf"(?<![{SYMBOLS}])[{SYMBOLS}]{{{LONG},}}+"
# Just after an assignment to a name with a credential's word in it; the first part only saves time.
AFTER_NAME = (r"(?<=[=:>\s\"'])(?<=[=:]>?\s{0,4}[\"']?)(?<=" + CREDENTIAL_WORDS.replace("(?i)(", "(?i:")
              + r"[\w.-]{0,30}[\"']?\s{0,4}[=:]{1,2}>?\s{0,4}[\"']?)")
# Up to the closing quote; without quotes up to white space, the next assignment or closing punctuation.
QUOTED = r"""(?<=")[^"\r\n]++(?=")|(?<=')[^'\r\n]++(?=')"""
BARE = r"""(?![=:>])(?:(?![&,;][\w-]{1,40}[=:]|[.,;:)\]}>]{0,4}(?:[\s"']|$))[^\s"'])++"""
CANDIDATE = f"{AFTER_NAME}(?:{QUOTED}|{BARE})|{RUN}"


def _count(text: Column, pattern: str) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))


def finding_features(found: Column, before: Column) -> list[Column]:
    """What the forest looks at, from a candidate and the text before it."""
    length = F.char_length(found)
    rest = F.regexp_replace(F.lower(found), "|".join(DICTIONARY), "")
    yes = lambda c: F.when(c, 1.0).otherwise(0.0)
    return [c.cast("double") for c in (
        length,
        _count(found, r"[A-Za-z](?=\d)|\d(?=[A-Za-z])") / length,
        _count(found, r"[a-z](?=[A-Z])|[A-Z](?=[a-z])") / length,
        _count(F.lower(found), COMMON_PAIRS) / length,
        _count(found, r"\d") / length,
        _count(found, r"[A-Z]") / length,
        _count(found, rf"[^\s{SYMBOLS}]") / length,
        _count(found, r"\s") / length,
        _count(found, r"[<>{}()\[\]*.]") / length,
        F.size(F.array_distinct(F.split(found, ""))) / length,
        (length - F.char_length(rest)) / length,
        yes(found.contains("/") | before.rlike(r"[/\\.]$")),
        yes(before.rlike(CREDENTIAL_WORDS)),
        yes(before.rlike(ASSIGNED)),
        yes(before.rlike(OTHER_WORDS)))]


def _given(value: Column, then) -> Column:
    """``then`` of a value that is worked out once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def running_totals(numbers: Column) -> Column:
    """For each number of an array the sum of those before it; slices keep the copied arrays short."""
    def totals(of: Column, value) -> Column:
        return F.aggregate(of, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + value(x))))

    def joined(slices: Column) -> Column:
        offsets = totals(slices, lambda s: F.element_at(s, -1))
        return F.flatten(F.zip_with(slices, F.slice(offsets, 1, F.size(slices)), lambda s, offset: F.transform(
            F.slice(s, 1, F.size(s) - 1), lambda x: x + offset)))

    begins = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(SLICE))
    return _given(F.transform(begins, lambda i: totals(F.slice(numbers, i, SLICE), lambda x: x)), joined)


def candidates(text: str | Column) -> Column:
    """Every occurrence of a candidate in a text, with its own place, neighbourhood and features."""
    text = F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))

    def placed(pieces: Column) -> Column:
        # A piece is a candidate and the length of the gap before it.
        begins = running_totals(F.transform(pieces, lambda p: p["gap"] + F.char_length(p["found"])))
        return F.zip_with(pieces, begins, lambda p, begin: F.struct(p["found"].alias("found"), (begin + p["gap"] + 1).alias("start")))

    def measured(c: Column) -> Column:
        near = F.greatest(c["start"] - NEAR_CHARS, F.lit(1))
        return _given(F.substring(text, near, c["start"] - near), lambda before: F.struct(
            c["found"].alias("found"), c["start"].alias("start"), before.alias("before"),
            F.array(*finding_features(c["found"], before)).alias("features")))

    found = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    gaps = F.transform(F.split(text, CANDIDATE), F.char_length)
    pieces = _given(found, lambda f: F.zip_with(f, F.slice(gaps, 1, F.size(f)), lambda x, gap: F.struct(
        x.alias("found"), gap.alias("gap"))))
    return F.transform(_given(pieces, placed), measured)


def label_findings(found: DataFrame) -> DataFrame:
    """Label findings that need no judgement: known key formats, and random values given to a credential's name."""
    named = (F.col("before").rlike(CREDENTIAL_WORDS + r".{0,12}$") & F.col("before").rlike(ASSIGNED)
             & F.col("found").rlike(r"[\d!@#^?~]") & F.col("found").rlike("[A-Za-z]") & ~F.col("found").rlike(r"\s"))
    return found.withColumn("label", F.when(named | F.col("found").rlike(KNOWN_FORMATS), 1.0).otherwise(0.0))


def _leaf_share(node) -> float:
    stats = list(node.impurityStats().stats())
    return stats[1] / sum(stats)


def _tree(node, features: Column) -> Column:
    """A trained tree as nested conditions; its value is the share of secrets in the leaf."""
    if node.subtreeDepth() == 0:
        return F.lit(_leaf_share(node))
    split = node.split()
    return (F.when(features[split.featureIndex()] <= split.threshold(), _tree(node.leftChild(), features))
            .otherwise(_tree(node.rightChild(), features)))


class SecretForest:
    """A random forest over finding features, applied as a column expression."""

    def __init__(self, trees: list, otherwise: float = 0.0):
        self.trees = trees
        self.otherwise = otherwise

    def score(self, found: Column, features: Column) -> Column:
        """Mean vote of the trees, or ``otherwise`` without any; 1 for known key formats, whatever the trees say."""
        votes = [_tree(t, features) for t in self.trees]
        mean = sum(votes[1:], votes[0]) / len(votes) if votes else F.lit(self.otherwise)
        return F.when(found.rlike(KNOWN_FORMATS), 1.0).otherwise(mean)


def train_secret_forest(labelled: DataFrame, sample_rows: int = 20_000, trees: int = 15, depth: int = 6) -> SecretForest:
    """Train on up to ``sample_rows`` distinct findings (found, before, label) of each label, both weighing the same.

    Of each label, the values that hash lowest are taken, each at one of its places. With a
    column ``source``, every source and label is sampled and weighed for itself. Where all
    findings have one label there is nothing to tell apart, and that label is the score.
    """
    if "source" not in labelled.columns:
        labelled = labelled.withColumn("source", F.lit(0))
    # Copied documents repeat their findings; each value counts once.
    values = cut_lineage(labelled.groupBy("source", "label", "found").agg(
        F.min(F.struct(F.xxhash64("before"), "before")).alias("at")).select("source", "label", "found", "at.before"))
    sample = lowest_draws(values, ["source", "label"], ["found"], sample_rows).select(
        "source", "label", array_to_vector(F.array(*finding_features(F.col("found"), F.col("before")))).alias("features")).persist()
    try:
        rows = {(r["source"], r["label"]): r["count"] for r in sample.groupBy("source", "label").count().collect()}
        if len({label for _, label in rows}) < 2:
            return SecretForest([], otherwise=max((label for _, label in rows), default=0.0))
        weight = F.lit(0.0)
        for (source, label), n in rows.items():
            shares = sum(other == label for _, other in rows)
            weight = F.when((F.col("source") == source) & (F.col("label") == label),
                            sum(rows.values()) / 2 / shares / n).otherwise(weight)
        forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5, featureSubsetStrategy="sqrt",
                                        minInstancesPerNode=2, weightCol="weight").fit(sample.withColumn("weight", weight))
        return SecretForest([t._call_java("rootNode") for t in forest.trees])
    finally:
        sample.unpersist()


def _trained_on(docs: DataFrame, labelled: DataFrame | None) -> SecretForest:
    """A forest trained on labelled findings, by default invented ones, and on those of ``docs`` that need no judgement."""
    judged = labelled if labelled is not None else labelled_examples(docs.sparkSession)
    plain = label_findings(docs.select(F.inline(candidates("text")))).select("found", "before", "label")
    return train_secret_forest(judged.select("found", "before", "label", F.lit(1).alias("source")).unionByName(
        plain.withColumn("source", F.lit(0))))


def secrets(text: str, forest: SecretForest, least: float = 0.5) -> Column:
    """The occurrences of candidates that the forest takes for secrets, with their score."""
    scored = F.transform(candidates(text), lambda c: F.struct(
        c["found"].alias("found"), c["start"].alias("start"), forest.score(c["found"], c["features"]).alias("score")))
    return F.filter(scored, lambda c: c["score"] >= least)


def scan_documents(spark: SparkSession, data_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """Secrets in all documents: where each begins, how long it is and its hash, never the secret itself.

    One row per occurrence (characters from 1), for repeated rows each time. Null and empty
    texts have none. ``labelled`` holds findings judged by people: found, before and label.
    """
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.select("doc_id", F.inline(secrets("text", _trained_on(docs, labelled))))
    return found.select("doc_id", "start", F.char_length("found").alias("length"),
                        F.sha2("found", 256).alias("secret_sha256"), "score")


def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """Replace every secret in the texts of ``docs`` by a mask; rows and other columns stay as they are.

    A value that is a secret in one place is masked in all places of that text, short values
    only where they are not part of a longer word. Null and empty texts stay; repeated rows
    are masked alike.
    """
    found = F.array_distinct(F.transform(secrets("text", _trained_on(docs, labelled)), lambda c: c["found"]))
    longest_first = F.array_sort(found, lambda a, b: F.char_length(b) - F.char_length(a))

    def mask(text: Column, secret: Column) -> Column:
        quoted = F.concat(F.lit(r"\Q"), F.replace(secret, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        alone = F.concat(F.lit("(?<![A-Za-z0-9])"), quoted, F.lit("(?![A-Za-z0-9])"))
        return (F.when(F.char_length(secret) < LONG, F.regexp_replace(text, alone, F.lit(MASK)))
                .otherwise(F.replace(text, secret, F.lit(MASK))))

    masked = F.aggregate(longest_first, F.col("text"), mask)
    return docs.withColumn("text", masked)
