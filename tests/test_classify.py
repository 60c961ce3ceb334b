"""The network of a line is told from its shape and connections on lines held out from learning."""

import os

from spark_topology.jobs import network
from spark_topology.operators import classify


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    features, labels = network._class_inputs(spark, folder)
    trained = classify.train_way_classes(features, labels.filter("way_class is not null"))
    assert trained.held_out_balanced_accuracy > 0.9
    rows = classify.predict_way_classes(trained, features.join(labels.filter("way_class is null"), "way_id", "left_semi")).collect()
    assert rows and all(r["predicted_class"] in classify.CLASS_KEYS for r in rows)
    assert all(0.0 < r["confidence"] <= 1.0 for r in rows)
