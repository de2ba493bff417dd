"""A quality classifier made of short rules over text statistics.

Shallow trees find conjunctions of thresholds, a lasso logistic regression
keeps the few that matter and weighs them, and the result is one Spark column
expression over the statistics.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.statistics import document_counts
from assay.llm.text import documents, labels, written

# Most labelled documents that the model is fitted on, drawn by a hash of their id.
FIT_DOCUMENTS = 20_000
TREES = 24
DEPTH = 3
PENALTY = 0.0005
SEED = 7

STATISTICS = {
    "words": "double(n_words)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_rate": "n_symbols / greatest(n_words, 1)",
    "mark_rate": "n_marks / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(n_letters, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "stop_rate": "n_stops / greatest(n_words, 1)",
    "distinct_share": "n_distinct / greatest(n_words, 1)",
    "line_words": "n_words / greatest(n_lines, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


def tree_rules(forest, names: list[str]) -> list[str]:
    """Every path from a root to a node below it, as a conjunction in SQL."""
    rules: dict[str, None] = {}

    def walk(node, path: tuple[str, ...]) -> None:
        if path:
            rules[" AND ".join(sorted(path))] = None
        if node.subtreeDepth():
            split = node.split()
            name, limit = names[split.featureIndex()], repr(float(split.threshold()))
            walk(node.leftChild(), (*path, f"{name} <= {limit}D"))
            walk(node.rightChild(), (*path, f"{name} > {limit}D"))

    for tree in forest.trees:
        walk(tree._call_java("rootNode"), ())
    return list(rules)


def fit_rules(rows: DataFrame, names: list[str], trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY,
              seed: int = SEED) -> tuple[float, dict[str, float]]:
    """Intercept and weight of each kept rule, for rows with the statistics and a ``label`` of 0 or 1.

    Without both labels there is no rule, and the intercept gives their
    smoothed share.
    """
    seen = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(seen) < 2:
        return (2.0 if seen.get(1) else -2.0 if seen else 0.0), {}
    train = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="0.5").fit(train)
    rules = tree_rules(forest, names)
    if not rules:
        return 0.0, {}
    held = rows.select("label", F.array(*[F.expr(r).cast("double") for r in rules]).alias("held"))
    from pyspark.ml.functions import array_to_vector

    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60, standardization=False)
    model = lasso.fit(held.select("label", array_to_vector("held").alias("features")))
    weights = dict(zip(rules, model.coefficients.toArray().tolist()))
    return float(model.intercept), {r: w for r, w in weights.items() if abs(w) > 1e-6}


def rule_score(intercept: float, rules: dict[str, float]) -> Column:
    """The fitted rules as one column expression from 0 to 1."""
    terms = "".join(f" + IF({rule}, {weight!r}D, 0D)" for rule, weight in rules.items())
    return F.expr(f"1D / (1D + exp(-({intercept!r}D{terms})))")


def score_quality(docs: DataFrame, marked: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """(doc_id, score) for every document; ``marked`` holds doc_id and ``quality`` (0 or 1) to learn from.

    Rows of ``marked`` without a quality teach nothing.  A null text is scored
    like an empty one.
    """
    statistics = written(document_counts(docs), "quality").select(
        "doc_id", *[F.expr(text).alias(name) for name, text in STATISTICS.items()])
    drawn = (marked.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents))
    rows = written(statistics.join(drawn, "doc_id").select(*STATISTICS, "label"), "quality")
    return statistics.select("doc_id", rule_score(*fit_rules(rows, list(STATISTICS))).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that never sees a quarter of the labels.

    The rows held out are those whose id, as text, has a CRC-32 that leaves 2
    when divided by 4.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = score_quality(documents(spark, folder), labels(spark, folder).where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
