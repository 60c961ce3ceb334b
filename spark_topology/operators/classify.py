"""Learning the network class of a way from its shape and connectivity.

Features come from the link table only (so they exist for every way of the
network, tagged or not): vertex and node counts, closure, length and
extent, how it bends and how even its steps are, how many of its nodes are
junctions, how many of its ends touch nothing, and its layer.
A random forest (Spark MLlib, trained on executors) learns the class key of
tagged ways and predicts it for untagged ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .nodes import node_way_counts

# Tag keys that name the network class of a way, in order of precedence.
CLASS_KEYS = ["highway", "power", "waterway", "railway", "man_made"]

FEATURES = [
    "n_links",
    "n_nodes",
    "closed",
    "length_deg",
    "extent_lon",
    "extent_lat",
    "junction_share",
    "n_dead_ends",
    "layer",
    "mean_step",
    "step_spread",
    "straightness",
    "mean_turn",
]


def class_key(tags) -> F.Column:
    """The first class key present with a non-null value, else null."""
    out = F.lit(None).cast("string")
    for k in reversed(CLASS_KEYS):
        out = F.when(tags[k].isNotNull(), F.lit(k)).otherwise(out)
    return out


def way_features(cells: DataFrame) -> DataFrame:
    """One feature row per way of the link table (``way_id, position, node_id, lon, lat, layer``)."""
    w = Window.partitionBy("way_id").orderBy("position")
    east = (F.col("lon") - F.lag("lon").over(w)) * F.cos(F.radians("lat"))
    north = F.col("lat") - F.lag("lat").over(w)
    steps = cells.select("way_id", "position", "node_id", "lon", "lat", "layer", east.alias("east"), north.alias("north"))
    steps = steps.withColumn("step", F.hypot("east", "north")).withColumn(
        "heading", F.when(F.col("step") > 0, F.atan2("north", "east"))
    )
    bend = F.abs(F.col("heading") - F.lag("heading").over(w))
    steps = steps.withColumn("turn", F.least(bend, F.lit(2 * math.pi) - bend))
    first = F.min(F.struct("position", "node_id"))["node_id"]
    last = F.max(F.struct("position", "node_id"))["node_id"]
    length = F.sum("step")
    per_way = steps.groupBy("way_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_links"),
        F.countDistinct("node_id").cast("double").alias("n_nodes"),
        (first == last).cast("double").alias("closed"),
        F.coalesce(length, F.lit(0.0)).alias("length_deg"),
        (F.max("lon") - F.min("lon")).alias("extent_lon"),
        (F.max("lat") - F.min("lat")).alias("extent_lat"),
        F.max("layer").cast("double").alias("layer"),
        F.coalesce(F.avg("step"), F.lit(0.0)).alias("mean_step"),
        F.coalesce(F.when(length > 0, F.stddev_pop("step") / F.avg("step")), F.lit(0.0)).alias("step_spread"),
        F.coalesce(F.when(length > 0, F.hypot(F.sum("east"), F.sum("north")) / length), F.lit(0.0)).alias("straightness"),
        F.coalesce(F.avg("turn"), F.lit(0.0)).alias("mean_turn"),
        first.alias("first_node"),
        last.alias("last_node"),
    )
    degrees = node_way_counts(cells.select("node_id", "way_id"))
    linked = cells.select("way_id", "node_id").distinct().join(degrees, "node_id")
    linked = linked.join(per_way.select("way_id", "first_node", "last_node"), "way_id")
    is_end = (F.col("node_id") == F.col("first_node")) | (F.col("node_id") == F.col("last_node"))
    conn = linked.groupBy("way_id").agg(
        F.avg((F.col("n_ways") >= 2).cast("double")).alias("junction_share"),
        F.sum((is_end & (F.col("n_ways") == 1)).cast("double")).alias("n_dead_ends"),
    )
    return per_way.drop("first_node", "last_node").join(conn, "way_id")


@dataclass(frozen=True)
class WayClassModel:
    """A fitted model with its held-out balanced accuracy (mean recall per class)
    beside that of always guessing the commonest class (one over the class count)."""

    model: PipelineModel
    held_out_balanced_accuracy: float
    majority_balanced_accuracy: float


def _balanced_accuracy(scored: DataFrame) -> float:
    per_class = scored.groupBy("label").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("r"))
    return float(per_class.agg(F.avg("r")).first()[0] or 0.0)


def train_way_classes(features: DataFrame, labels: DataFrame, seed: int = 7, held_out: float = 0.2) -> WayClassModel:
    """Fits the forest on ``features`` joined to ``labels`` (``way_id, way_class``).

    Classes are weighted by inverse frequency, so rare classes are learnt
    rather than drowned by the commonest one.
    """
    data = features.join(labels, "way_id")
    counts = data.groupBy("way_class").agg(F.count(F.lit(1)).alias("n"))
    n_classes = counts.count()
    total = data.count()
    weighted = data.join(
        F.broadcast(counts.select("way_class", (F.lit(total) / (F.lit(n_classes) * F.col("n"))).alias("weight"))),
        "way_class",
    )
    train, test = weighted.randomSplit([1 - held_out, held_out], seed=seed)
    indexer = StringIndexer(inputCol="way_class", outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        numTrees=60, maxDepth=8, seed=seed, labelCol="label", featuresCol="features", weightCol="weight"
    )
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    balanced = _balanced_accuracy(model.transform(test))
    return WayClassModel(model, balanced, 1.0 / n_classes if n_classes else 0.0)


def predict_way_classes(trained: WayClassModel, features: DataFrame) -> DataFrame:
    """``way_id, predicted_class, confidence`` for every feature row."""
    labels = trained.model.stages[0].labels
    scored = trained.model.transform(features)
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=labels)
    named = to_name.transform(scored)
    return named.select(
        "way_id",
        "predicted_class",
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )
