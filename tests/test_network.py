import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from campanile.operators import network as networks
from campanile.operators.network import Network, train


def test_rows_that_come_in_one_piece_are_learnt_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(networks, "scratch_path", lambda spark, name: str(tmp_path / name))
    rows = spark.range(1000).select((F.col("id") % 2).alias("label"), array_to_vector(F.array(F.rand(1))).alias("features"))
    train(Network.new((1, 4, 2), 1), rows.coalesce(1), 1)
    assert len(list((tmp_path / "network-rows").glob("part-*"))) == 4


def test_all_parts_of_the_weights_change_and_the_given_network_stays(spark, monkeypatch):
    monkeypatch.setattr(networks, "PART_VALUES", 1 << 16)
    rows = spark.range(100).select((F.col("id") % 2).alias("label"), array_to_vector(F.array(F.rand(1))).alias("features"))
    start = Network.new((1, 300, 300, 2), 1)
    before = start.weights.copy()
    found = train(start, rows, 1)
    assert len(before) > networks.PART_VALUES and np.array_equal(start.weights, before)
    assert (found.weights[:networks.PART_VALUES] != before[:networks.PART_VALUES]).any()
    assert (found.weights[networks.PART_VALUES:] != before[networks.PART_VALUES:]).any()


def test_weights_are_sent_to_the_tasks_in_half_precision(spark, monkeypatch):
    sent, broadcast = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda sc, value: sent.append(value.nbytes) or broadcast(sc, value))
    rows = spark.range(100).select((F.col("id") % 2).alias("label"), array_to_vector(F.array(F.rand(1))).alias("features"))
    start = Network.new((1, 30, 2), 1)
    found = train(start, rows, 2)
    assert sent == [2 * len(start.weights)] * 2 and found.weights.dtype == np.float32
