"""Data-parallel fitting of the window classifiers, and the experiment grid.

Training follows local steps with weight averaging: in every epoch each fit's
weights (and Adam moments) are broadcast, every shard of its training windows
runs shuffled mini-batches of 32 with Adam in one task, and the shard results
are averaged by row count. All fits of a grid are key columns of the same job,
so one Spark job per epoch trains every fit.
Validation loss is computed by a distributed scoring pass; training stops
after ``patience`` epochs without strict improvement and keeps the best
weights. Windows are dealt to shards once, each written as one row that every
epoch reads in place. Shards are bounded in rows, since a task holds one in memory.

What passes through the driver is bounded by the architecture and the number
of fits: one weight set per (fit, shard) per epoch, like a gradient
aggregation.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from anomark.functions.runid import build_run_id
from anomark.operators import neural, perturb, training
from anomark.operators.metrics import classification_metrics, pr_auc, roc_auc
from anomark.operators.series import series_position
from anomark.plans import network, sequences, valves
from anomark.session import MOST_TASKS, cut_lineage, settings
from anomark.sources import sinks
from anomark.sources.tables import NETWORK_FEATURES, VALVE_FEATURES

MAX_EPOCHS = 50
PATIENCE = 5
LEARNING_RATE = 1e-3
BATCH = 32
ROWS_PER_SHARD = 20_000
MODELS = ("lstm", "gru", "cnn1d")
SCENARIOS = ("original", "noise", "unseen")
LOSSES = ("bce", "bce_weighted")


def _pack(obj) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **{k: np.asarray(v) for k, v in obj.items()})
    return buf.getvalue()


def _unpack(b: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(b)) as z:
        return {k: z[k] for k in z.files}


SHARD_SCHEMA = "fit_id string, shard int, rows long, x binary, label binary"
# Shards are few and take seconds each, so every file of them is read by a task of its own.
A_TASK_PER_FILE = {"spark.sql.files.openCostInBytes": str(128 * 1024 * 1024)}


def _shard_row(windows: pa.Table) -> pa.Table:
    """The windows of one shard as one row; their values are single-precision numbers."""
    def values(column: pa.ChunkedArray) -> bytes:
        return column.to_numpy().astype(np.float32).tobytes()

    return pa.table({"fit_id": windows["fit_id"][:1], "shard": windows["shard"][:1], "rows": [len(windows)],
                     "x": [values(pa.chunked_array([c.flatten() for c in windows["x"].chunks]))],
                     "label": [values(windows["label"])]})


def _written_shards(windows: DataFrame, rows_per_shard: int) -> tuple[DataFrame, dict[str, int]]:
    """Windows (fit_id, key, x, label) dealt to shards of about ``rows_per_shard``, and each fit's number of shards."""
    spark = windows.sparkSession
    sizes = windows.groupBy("fit_id").agg(F.count(F.lit(1)).alias("n")).collect()
    shards = {r["fit_id"]: math.ceil(r["n"] / rows_per_shard) for r in sizes}
    smap = spark.createDataFrame(list(shards.items()), "fit_id string, _shards int")
    dealt = (windows.join(F.broadcast(smap), "fit_id")
             .withColumn("shard", F.pmod(F.xxhash64("fit_id", "key"), F.col("_shards")).cast("int"))
             .select("fit_id", "shard", F.flatten("x").alias("x"), "label")
             .repartition(max(1, min(4 * sum(shards.values()), MOST_TASKS)), "fit_id", "shard"))
    return cut_lineage(dealt.groupBy("fit_id", "shard").applyInArrow(_shard_row, SHARD_SCHEMA)), shards


def _shards(parts: Iterator[pd.DataFrame], length: int) -> Iterator[tuple[str, int, np.ndarray, np.ndarray]]:
    """(fit_id, shard, x [B, L, F], labels [B]) of every shard."""
    for pdf in parts:
        for r in pdf.itertuples(index=False):
            x, y = (np.frombuffer(b, np.float32).astype(np.float64) for b in (r.x, r.label))
            yield r.fit_id, r.shard, x.reshape(r.rows, length, -1), y


def _shard_job(state_bc, configs: dict, length: int, epoch: int):
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for fit_id, shard, x, y in _shards(parts, length):
            cfg = configs[fit_id]
            st = state_bc.value[fit_id]
            w, m, v = _unpack(st["w"]), _unpack(st["m"]), _unpack(st["v"])
            seed = (cfg["seed"] * 1_000_003 + epoch * 7_919 + shard) % (2 ** 32)
            step, loss_sum, correct = training.local_epoch(
                cfg["kind"], x, y, w, m, v, st["step"], cfg["pos_weight"], BATCH, LEARNING_RATE, seed)
            n = float(len(y))
            yield pd.DataFrame({"fit_id": [fit_id], "shard": [shard], "rows": [len(y)],
                                "loss_sum": [loss_sum], "correct": [correct], "step": [step],
                                "w": [_pack(_scaled(w, n))], "m": [_pack(_scaled(m, n))],
                                "v": [_pack(_scaled(v, n))]})
    return run


def _scaled(d: dict[str, np.ndarray], f: float) -> dict[str, np.ndarray]:
    return {k: a * f for k, a in d.items()}


def _sum_blobs(blobs) -> bytes:
    total: dict[str, np.ndarray] = {}
    for b in blobs:
        for k, a in _unpack(b).items():
            total[k] = total[k] + a if k in total else a.copy()
    return _pack(total)


PART_SCHEMA = ("fit_id string, shard int, rows long, loss_sum double, correct long, step long, "
               "w binary, m binary, v binary")


def _merge_parts(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sum the row-weighted shard results of one (fit, bucket)."""
    return pd.DataFrame({"fit_id": [pdf["fit_id"].iloc[0]], "shard": [int(pdf["shard"].iloc[0])],
                         "rows": [int(pdf["rows"].sum())], "loss_sum": [float(pdf["loss_sum"].sum())],
                         "correct": [int(pdf["correct"].sum())], "step": [int(pdf["step"].max())],
                         "w": [_sum_blobs(pdf["w"])], "m": [_sum_blobs(pdf["m"])],
                         "v": [_sum_blobs(pdf["v"])]})


def tree_reduce(parts: DataFrame, max_shards: int, fanout: int = 32) -> DataFrame:
    """Combine per-shard results in Spark, ``fanout`` at a time, until each fit
    has at most ``fanout`` rows; what reaches the driver does not grow with
    the number of shards."""
    level = max_shards
    while level > fanout:
        parts = (parts.withColumn("shard", (F.col("shard") / F.lit(fanout)).cast("int"))
                 .groupBy("fit_id", "shard").applyInPandas(_merge_parts, PART_SCHEMA))
        level = math.ceil(level / fanout)
    return parts


def _average(parts: list[dict], key: str) -> dict[str, np.ndarray]:
    total = sum(p["rows"] for p in parts)
    return _scaled(_unpack(_sum_blobs([p[key] for p in parts])), 1.0 / total)


def _val_scores(val: DataFrame, weights_bc, configs: dict, length: int) -> DataFrame:
    """Per fit: rows, weighted BCE and accuracy of its validation windows."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for fit_id, _, x, y in _shards(parts, length):
            cfg = configs[fit_id]
            z = neural.logits(cfg["kind"], x, _unpack(weights_bc.value[fit_id]))
            loss = cfg["pos_weight"] * y * np.logaddexp(0, -z) + (1 - y) * np.logaddexp(0, z)
            yield pd.DataFrame({"fit_id": [fit_id], "rows": [len(y)], "loss": [loss.sum()],
                                "ok": [((z >= 0) == y).sum()]})

    scored = val.mapInPandas(run, "fit_id string, rows long, loss double, ok long")
    rows = F.sum("rows")
    return scored.groupBy("fit_id").agg(rows.alias("rows"), (F.sum("loss") / rows).alias("val_loss"),
                                        (F.sum("ok") / rows).alias("val_acc"))


# Largest weight state (weights and Adam moments of every fit) broadcast per epoch.
MAX_STATE_BYTES = 256 * 1024 * 1024


def fit_classifiers(train: DataFrame, val: DataFrame, configs: dict[str, dict], n_features: int,
                    length: int = sequences.LENGTH, max_epochs: int = MAX_EPOCHS,
                    patience: int = PATIENCE, rows_per_shard: int = ROWS_PER_SHARD):
    """Fit every configuration, as many at once as the broadcast bound allows.

    ``train`` and ``val`` hold (fit_id, key, x, label) windows; ``configs``
    maps fit_id to {kind, pos_weight, seed}. Returns (history rows as a list of
    dicts, best weights per fit, best epoch per fit).
    """
    sizes = {fid: 3 * 8 * sum(a.size for a in training.init_weights(c["kind"], n_features, 0).values())
             for fid, c in configs.items()}
    waves, cur, used = [], {}, 0
    for fid in sorted(configs):
        if cur and used + sizes[fid] > MAX_STATE_BYTES:
            waves.append(cur)
            cur, used = {}, 0
        cur[fid] = configs[fid]
        used += sizes[fid]
    if cur:
        waves.append(cur)
    history, weights, best = [], {}, {}
    for wave in waves:
        ids = sorted(wave)
        h, w, b = _fit_wave(train.where(F.col("fit_id").isin(ids)), val.where(F.col("fit_id").isin(ids)),
                            wave, n_features, length, max_epochs, patience, rows_per_shard)
        history += h
        weights.update(w)
        best.update(b)
    return history, weights, best


def _fit_wave(train: DataFrame, val: DataFrame, configs: dict[str, dict], n_features: int,
              length: int, max_epochs: int, patience: int, rows_per_shard: int):
    spark = train.sparkSession
    tr, shards = _written_shards(train, rows_per_shard)
    va, _ = _written_shards(val, rows_per_shard)
    state = {}
    for fid, cfg in configs.items():
        w = training.init_weights(cfg["kind"], n_features, cfg["seed"])
        zeros = {k: np.zeros_like(a) for k, a in w.items()}
        state[fid] = {"w": _pack(w), "m": _pack(zeros), "v": _pack(zeros), "step": 0}
    best = {fid: (math.inf, None, 0) for fid in configs}
    waiting = {fid: 0 for fid in configs}
    active = set(k for k in configs if k in shards)
    history = []
    max_shards = max(shards.values()) if shards else 1
    for epoch in range(1, max_epochs + 1):
        if not active:
            break
        bc = spark.sparkContext.broadcast({k: state[k] for k in active})
        shard_parts = tr.where(F.col("fit_id").isin(sorted(active))).mapInPandas(
            _shard_job(bc, configs, length, epoch), PART_SCHEMA)
        with settings(spark, A_TASK_PER_FILE):
            parts = tree_reduce(shard_parts, max_shards).collect()
        bc.unpersist()
        by_fit: dict[str, list] = {}
        for p in parts:
            by_fit.setdefault(p["fit_id"], []).append(p.asDict())
        for fid, ps in by_fit.items():
            state[fid] = {"w": _pack(_average(ps, "w")), "m": _pack(_average(ps, "m")),
                          "v": _pack(_average(ps, "v")), "step": max(p["step"] for p in ps)}
        wbc = spark.sparkContext.broadcast({k: state[k]["w"] for k in active})
        scores = _val_scores(va.where(F.col("fit_id").isin(sorted(active))), wbc, configs, length)
        with settings(spark, A_TASK_PER_FILE):
            vals = {r["fit_id"]: r for r in scores.collect()}
        wbc.unpersist()
        for fid in sorted(active):
            ps = by_fit.get(fid, [])
            rows = sum(p["rows"] for p in ps) or 1
            vr = vals.get(fid)
            val_loss = vr["val_loss"] if vr else None
            history.append({"fit_id": fid, "epoch": epoch,
                            "train_loss": sum(p["loss_sum"] for p in ps) / rows,
                            "val_loss": val_loss, "train_acc": sum(p["correct"] for p in ps) / rows,
                            "val_acc": vr["val_acc"] if vr else None})
            score = val_loss if val_loss is not None else history[-1]["train_loss"]
            if score < best[fid][0]:
                best[fid] = (score, state[fid]["w"], epoch)
                waiting[fid] = 0
            else:
                waiting[fid] += 1
                if waiting[fid] >= patience:
                    active.discard(fid)
    weights = {fid: _unpack(b[1]) if b[1] is not None else _unpack(state[fid]["w"])
               for fid, b in best.items()}
    return history, weights, {fid: b[2] for fid, b in best.items()}


HISTORY_SCHEMA = ("run_id string, epoch int, train_loss double, val_loss double, train_acc double, "
                  "val_acc double, best_epoch int")


def _history_frame(spark: SparkSession, history, best_epochs, names) -> DataFrame:
    rows = [(names[h["fit_id"]], h["epoch"], h["train_loss"], h["val_loss"], h["train_acc"],
             h["val_acc"], best_epochs[h["fit_id"]]) for h in history]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def weights_frame(spark: SparkSession, weights: dict[str, dict[str, np.ndarray]], names) -> DataFrame:
    """Weights as the run artefact table (run_id, name, shape, values)."""
    rows = [(names[fid], k, [int(s) for s in a.shape], [float(v) for v in a.reshape(-1)])
            for fid, w in weights.items() for k, a in sorted(w.items())]
    return spark.createDataFrame(rows, "run_id string, name string, shape array<int>, values array<float>")


# ---------------------------------------------------------------- window sources

def network_split_windows(spark: SparkSession, folder: str, length: int = sequences.LENGTH) -> DataFrame:
    """Windows inside each (district, split) of the prepared network timeline."""
    rows, _ = network.prepared_timeline(spark, folder)
    w = sequences.windows(rows, ["district", "split"], "spos", NETWORK_FEATURES, "anomaly", length)
    return w.withColumn("key", F.concat_ws("|", "district", F.col("start_pos").cast("string")))


def valve_split_windows(spark: SparkSession, folder: str, length: int = sequences.LENGTH) -> DataFrame:
    """Windows inside each recording of every fold; 'val' is the last fifth of
    the fold's non-test readings (a recording may be cut there)."""
    rows, _ = valves.prepared_folds(spark, folder)
    tail = valves.validation_tail_split(spark, folder).withColumnRenamed("split", "_split")
    x = rows.join(tail, ["fold", "reading_id"]).drop("split").withColumnRenamed("_split", "split")
    x = series_position(x, ["fold", "split", "source_file"], ["pos", "reading_id"], "wpos",
                        span=F.col("pos"))
    w = sequences.windows(x, ["fold", "split", "source_file"], "wpos", VALVE_FEATURES, "anomaly", length)
    return w.withColumn("key", F.concat_ws("|", "source_file", F.col("start_pos").cast("string")))


def _train_pos_weight(train: DataFrame) -> DataFrame:
    p = F.try_divide(F.sum("label"), F.count(F.lit(1)).cast("double"))
    return train.groupBy("fit_id").agg(sequences.pos_weight(p).alias("pos_weight"))


def sequence_classifier_fit(spark: SparkSession, folder: str, kind: str = "gru",
                            loss: str = "bce_weighted", seed: int = 42,
                            max_epochs: int = MAX_EPOCHS, patience: int = PATIENCE,
                            out_dir: str | None = None) -> DataFrame:
    """Fit a classifier on the network train windows and one per fold of the
    valve recordings, with early stopping on the validation windows; returns the
    per-epoch history of every fit (with the best epoch). With ``out_dir`` the
    histories and best weights are written as the run artefact tables."""
    if kind not in MODELS or loss not in LOSSES:
        raise ValueError(f"model must be one of {MODELS} and loss one of {LOSSES}")
    sources = {"network": (network_split_windows(spark, folder).withColumn("fold", F.lit(None).cast("int")), NETWORK_FEATURES),
               "valves": (valve_split_windows(spark, folder), VALVE_FEATURES)}
    history, weights, best = [], {}, {}
    for dataset, (windows, features) in sources.items():
        fid = build_run_id(F.lit(dataset), F.lit(kind), F.lit("original"), F.lit(seed),
                           F.col("fold").cast("int"), F.lit(loss == "bce_weighted"))
        win = cut_lineage(windows.withColumn("fit_id", fid).select("fit_id", "split", "key", "x", "label"))
        train, val = win.where(F.col("split") == "train"), win.where(F.col("split") == "val")
        configs = {r["fit_id"]: {"kind": kind, "seed": seed,
                                 "pos_weight": float(r["pos_weight"]) if loss == "bce_weighted" else 1.0}
                   for r in _train_pos_weight(train).collect()}
        if not configs:
            continue
        h, w, b = fit_classifiers(train, val, configs, len(features), max_epochs=max_epochs, patience=patience)
        history += h
        weights.update(w)
        best.update(b)
    names = {fid: fid for fid in best}
    hist = _history_frame(spark, history, best, names)
    if out_dir:
        sinks.write_parquet(hist, f"{out_dir}/history")
        sinks.write_parquet(weights_frame(spark, weights, names), f"{out_dir}/weights")
    return hist


# ---------------------------------------------------------------- grid

def classifier_grid(spark: SparkSession, folder: str, datasets=("valves", "network"),
                    models=MODELS, scenarios=SCENARIOS, seeds=perturb.SEEDS,
                    folds=tuple(range(valves.K)), losses=LOSSES, max_epochs: int = MAX_EPOCHS,
                    patience: int = PATIENCE, out_dir: str | None = None) -> DataFrame:
    """Metrics of every dataset x model x scenario x seed x fold x loss run.

    Scenarios only change test data, so one fit per (dataset, model, seed,
    fold, loss) serves all of them; every fit trains in the same per-epoch job.
    """
    parts = []
    if "network" in datasets:
        nw = network_split_windows(spark, folder).withColumn("fold", F.lit(None).cast("int"))
        parts.append(nw.select(F.lit("network").alias("dataset"), "fold", "split", "key", "x", "label"))
    if "valves" in datasets:
        vw = valve_split_windows(spark, folder).where(F.col("fold").isin(list(folds)))
        parts.append(vw.select(F.lit("valves").alias("dataset"), F.col("fold").cast("int"), "split",
                               "key", "x", "label"))
    win = parts[0]
    for p in parts[1:]:
        win = win.unionByName(p)
    win = cut_lineage(win)
    fits = []
    for d, m, s, f, lo in product(datasets, models, seeds, folds if "valves" in datasets else [None],
                                  losses):
        fold = f if d == "valves" else None
        fits.append((d, m, int(s), fold, lo))
    fits = sorted(set(fits), key=lambda t: (t[0], t[1], t[2], -1 if t[3] is None else t[3], t[4]))
    fit_rows = spark.createDataFrame(
        [(f"{d}|{m}|{s}|{f}|{lo}", d, m, s, f, lo) for d, m, s, f, lo in fits],
        "fit_id string, dataset string, model string, seed int, fold int, loss string")
    keyed = win.alias("w").join(F.broadcast(fit_rows.alias("c")),
                                (F.col("w.dataset") == F.col("c.dataset"))
                                & F.col("w.fold").eqNullSafe(F.col("c.fold")))
    keyed = keyed.select("c.fit_id", "c.dataset", "c.model", "c.seed", "c.fold", "c.loss", "w.split",
                         "w.key", "w.x", "w.label")
    train = keyed.where(F.col("split") == "train")
    pws = {r["fit_id"]: r["pos_weight"] for r in _train_pos_weight(train).collect()}
    configs = {}
    for d, m, s, f, lo in fits:
        fid = f"{d}|{m}|{s}|{f}|{lo}"
        configs[fid] = {"kind": m, "seed": s, "pos_weight": float(pws.get(fid, 1.0)) if lo == "bce_weighted" else 1.0}
    n_feat = {"network": len(NETWORK_FEATURES), "valves": len(VALVE_FEATURES)}
    weights_all = {}
    for d in datasets:
        sub = {k: c for k, c in configs.items() if k.startswith(d + "|")}
        _, w, _ = fit_classifiers(train.where(F.col("dataset") == d),
                                  keyed.where((F.col("split") == "val") & (F.col("dataset") == d)),
                                  sub, n_feat[d], max_epochs=max_epochs, patience=patience)
        weights_all.update(w)
    return _grid_metrics(spark, folder, fits, configs, weights_all, scenarios, out_dir)


def _n_features(w: dict[str, np.ndarray]) -> int:
    return int(w["conv1.weight"].shape[1] if "conv1.weight" in w else w["rnn.weight_ih_l0"].shape[1])


def score_by_fit(windows: DataFrame, weights: dict[str, dict[str, np.ndarray]], configs: dict,
                 carry: list[str], length: int = sequences.LENGTH) -> DataFrame:
    """Score windows keyed by ``fit_id`` with each fit's weights (one broadcast
    of all of them, checked against ``MAX_STATE_BYTES``)."""
    nbytes = sum(a.nbytes for w in weights.values() for a in w.values())
    if nbytes > MAX_STATE_BYTES:
        raise ValueError(f"weights of {len(weights)} fits take {nbytes} bytes, above {MAX_STATE_BYTES}")
    spark = windows.sparkSession
    bc = spark.sparkContext.broadcast({k: _pack(w) for k, w in weights.items()})
    kinds = {k: c["kind"] for k, c in configs.items()}
    flat = windows.select("fit_id", *carry, F.flatten("x").alias("_x"), "label")
    fields = {f.name: f.dataType.simpleString() for f in flat.schema.fields}
    schema = ", ".join(["fit_id string"] + [f"`{c}` {fields[c]}" for c in carry]
                       + ["y_true int", "y_prob double", "y_pred int"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ws = {k: _unpack(b) for k, b in bc.value.items()}
        for b in batches:
            if b.num_rows == 0:
                continue
            ids = np.asarray(b.column("fit_id").to_pylist())
            offsets = b.column("_x").offsets.to_numpy()
            values = b.column("_x").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            prob = np.zeros(b.num_rows)
            for fid in np.unique(ids):
                sel = np.nonzero(ids == fid)[0]
                nf = _n_features(ws[fid])
                x = np.stack([values[offsets[i]:offsets[i + 1]] for i in sel]).reshape(len(sel), length, nf)
                prob[sel] = 1.0 / (1.0 + np.exp(-neural.logits(kinds[fid], x, ws[fid])))
            y = b.column("label").to_numpy(zero_copy_only=False).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [b.column("fit_id")] + [b.column(c) for c in carry]
                + [pa.array(y), pa.array(prob), pa.array((prob >= 0.5).astype(np.int32))],
                names=["fit_id", *carry, "y_true", "y_prob", "y_pred"])

    return flat.mapInArrow(run, schema)


def _grid_metrics(spark, folder, fits, configs, weights_all, scenarios, out_dir) -> DataFrame:
    """Score every fit's test windows under every scenario in one plan and tabulate.

    Test rows are expanded once per (scenario, seed); windows join the fit
    table on (dataset, fold, seed), so each window is scored by every fit that
    shares its test data.
    """
    seeds = sorted({s for _, _, s, _, _ in fits})
    names = perturb.canonical_scenarios(scenarios)
    parts = []
    datasets = {d for d, *_ in fits}
    if "network" in datasets:
        nrows, _ = network.prepared_timeline(spark, folder)
        test = nrows.where(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int"))
        x = perturb.scenario_expand(test, NETWORK_FEATURES, ["row_id"], names, seeds)
        win = sequences.windows(x, ["scenario", "seed", "fold", "district"], "spos", NETWORK_FEATURES,
                                "anomaly")
        parts.append(win.select(F.lit("network").alias("dataset"), "fold", "scenario", "seed", "x", "label"))
    if "valves" in datasets:
        vfolds = sorted({f for d, _, _, f, _ in fits if d == "valves"})
        vrows, _ = valves.prepared_folds(spark, folder)
        test = vrows.where((F.col("split") == "test") & F.col("fold").isin(vfolds))
        x = perturb.scenario_expand(test, VALVE_FEATURES, ["fold", "reading_id"], names, seeds)
        win = sequences.windows(x, ["scenario", "seed", "fold", "source_file"], "pos", VALVE_FEATURES,
                                "anomaly")
        parts.append(win.select(F.lit("valves").alias("dataset"), F.col("fold").cast("int"), "scenario",
                                "seed", "x", "label"))
    win = parts[0]
    for p in parts[1:]:
        win = win.unionByName(p)
    fit_rows = spark.createDataFrame(
        [(f"{d}|{m}|{s}|{f}|{lo}", d, s, f) for d, m, s, f, lo in fits],
        "fit_id string, dataset string, seed int, fold int")
    keyed = win.alias("w").join(F.broadcast(fit_rows.alias("c")),
                                (F.col("w.dataset") == F.col("c.dataset")) & (F.col("w.seed") == F.col("c.seed"))
                                & F.col("w.fold").eqNullSafe(F.col("c.fold")))
    keyed = keyed.select("c.fit_id", "w.scenario", "w.x", "w.label")
    scored = cut_lineage(score_by_fit(keyed, weights_all, configs, ["scenario"]))
    meta = spark.createDataFrame(
        [(f"{d}|{m}|{s}|{f}|{lo}", d, m, s, f, lo, float(configs[f"{d}|{m}|{s}|{f}|{lo}"]["pos_weight"]))
         for d, m, s, f, lo in fits],
        "fit_id string, dataset string, model string, seed int, fold int, loss_type string, pos_weight double")
    scen_name = F.when(F.col("scenario") == "drift", F.lit("unseen")).otherwise(F.col("scenario"))
    allp = scored.join(F.broadcast(meta), "fit_id").withColumn(
        "run_id", build_run_id(F.col("dataset"), F.col("model"), scen_name, F.col("seed"), F.col("fold"),
                               F.col("loss_type") == "bce_weighted"))
    cm = classification_metrics(allp, ["run_id", "loss_type", "pos_weight"], "y_true", "y_pred")
    out = (cm.join(roc_auc(allp, ["run_id"], "y_true", "y_prob"), "run_id", "left")
           .join(pr_auc(allp, ["run_id"], "y_true", "y_prob"), "run_id", "left")
           .select("run_id", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc",
                   "pos_weight", "loss_type"))
    if out_dir:
        sinks.write_parquet(out, f"{out_dir}/run_metrics")
        sinks.write_parquet(allp.select("run_id", "y_true", "y_prob", "y_pred"), f"{out_dir}/run_predictions")
    return out
