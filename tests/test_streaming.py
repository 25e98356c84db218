"""Streaming jobs equal their batch counterparts across batches and restarts."""

from __future__ import annotations

import numpy as np
import pandas as pd

import brute
from anomark.plans import network
from anomark.sources.tables import VALVE_DOUBLES
from anomark.streaming import profile, scoring


def stage(spark, df, key, folder, chunks=3):
    """Yield after each chunk of ``df`` (in ``key`` order) lands in ``folder``."""
    lo, hi = df.agg({key: "min"}).first()[0], df.agg({key: "max"}).first()[0]
    width = (hi - lo) / chunks
    for i in range(chunks):
        a, b = lo + i * width, lo + (i + 1) * width
        part = df.where(f"{key} >= {a}" + (f" AND {key} < {b}" if i < chunks - 1 else ""))
        part.coalesce(1).sortWithinPartitions(key).write.mode("append").parquet(folder)
        yield


def test_recording_profile_survives_restarts(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/odd/valve_readings.parquet")
    # A repeated delivery landing in a later batch: a copy of some rows, staged last.
    again = raw.orderBy("reading_id").limit(5)
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in stage(spark, raw, "reading_id", src):
        profile.run_recording_profile(spark, src, raw.schema, out, ckpt)
    again.write.mode("append").parquet(src)
    profile.run_recording_profile(spark, src, raw.schema, out, ckpt)
    got = {r.source_file: tuple(r[1:]) for r in profile.current_profile(spark, out).collect()}
    want = {r.source_file: tuple(r[1:]) for r in profile.recording_profile(raw).collect()}
    assert got == want


def test_recording_profile_keeps_its_state_on_disk(spark, tmp_path):
    features = [f"double(id) AS {c}" for c in VALVE_DOUBLES]
    raw = spark.range(50).selectExpr("id AS reading_id", "'rig' AS source_group", "'0.csv' AS file_name",
                                     "'2020-01-01 00:00:00' AS recorded_at", *features, "0.0 AS anomaly")
    raw.write.parquet(str(tmp_path / "in"))
    profile.run_recording_profile(spark, str(tmp_path / "in"), raw.schema, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    written = {f.suffix for f in (tmp_path / "ckpt" / "state").rglob("*") if not f.name.startswith((".", "_"))}
    assert ".zip" in written and ".delta" not in written  # the files of RocksDB, not those of a store in memory
    assert spark.conf.get(f"{profile.STATE}.providerClass", None) is None


def test_stream_word_scoring_matches_fixed_segments(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    raw = spark.read.parquet(f"{folder}/network_readings.parquet")
    words = network.level_words(spark, folder)
    model = network.level_model(words)
    stats = network.level_train_stats(spark, folder)
    mapping = scoring.word_mapping(spark, model.states, 4, 3)
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in stage(spark, raw, "row_id", src):
        scoring.run_decisions(spark, src, raw.schema, stats, mapping, model.edges, out, ckpt)
    got = spark.read.parquet(out).toPandas()
    assert not got.duplicated(["district", "step"]).any()
    states = {r.state for r in model.states.collect()}
    edges = {(r.src, r.dst): (r.n, r.probability) for r in model.edges.collect()}
    st = {r.district: (r.mean, r.std) for r in stats.collect()}
    df = pd.read_parquet(f"{folder}/network_readings.parquet").sort_values("row_id")
    n = 0
    for d, g in df.groupby("district"):
        v = g["level_t1"].to_numpy(float)
        v = v[~np.isnan(v)]
        m, s = st[d]
        z = (v - m) / (s or 1.0)
        k = len(z) // 4
        means = z[:4 * k].reshape(k, 4).mean(axis=1)
        text = brute.letters_of(means, 3)
        ws = [text[i:i + 4] for i in range(len(text) - 3)]
        mine = got[got["district"] == d].set_index("step")
        for dec in brute.decide(ws, states, edges):
            r = mine.loc[dec["step"]]
            assert r["pattern"] == dec["pattern"]
            assert abs(r["probability"] - dec["probability"]) < 1e-12
            assert r["decision"] == dec["decision"]
            n += 1
    assert n == len(got)
