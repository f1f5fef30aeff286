"""Jobs on confirmed observations, and explanations of models, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from brute import margin, pairwise_auc, probability, read
from brute import stored_model as plain_model
from sporecast.columns import FEATURE_COLUMNS
from sporecast.operators.upsert import upsert_latest
from sporecast.plans import explain_jobs, feed_jobs, scoring_jobs
from sporecast.session import work_path
from sporecast.sources.model_store import published_folder, read_model_folder
from sporecast.streaming import observation_streams


def newest(rows: list[dict], key: str, order: str) -> dict[int, dict]:
    out: dict[int, dict] = {}
    for row in rows:
        if row[key] not in out or row[order] > out[row[key]][order]:
            out[row[key]] = row
    return out


@pytest.fixture(scope="module")
def pairs(tiny) -> list[tuple[dict, int]]:
    truth = newest(read(tiny, "confirmations"), "obs_id", "confirmed_at")
    seen = newest(read(tiny, "observations"), "obs_id", "sent_at")
    return [(o, int(truth[i]["class"] == "e")) for i, o in seen.items() if i in truth and truth[i]["class"] in ("e", "p")]


def test_monthly_measures_of_every_model(spark, tiny, pairs):
    found = {(r["model_id"], r["month"]): r for r in feed_jobs.monitor_models_on_feed(spark, tiny).collect()}
    by_month = defaultdict(list)
    for row, y in pairs:
        by_month[row["sent_at"].date().replace(day=1)].append((row, y))
    assert len(found) == 4 * len(by_month)
    for m in (1, 3):
        model = plain_model(tiny, m)
        for month, rows in by_month.items():
            r = found[m, month]
            scored = [(round(margin(row, model), 9), y) for row, y in rows]
            losses = [-math.log(probability(s) if y else 1 - probability(s)) for s, y in scored]
            assert (r["rows"], r["positives"]) == (len(rows), sum(y for _, y in rows))
            assert r["logloss"] == pytest.approx(sum(losses) / len(losses), abs=1e-8)
            assert r["mean_p"] == pytest.approx(sum(probability(s) for s, _ in scored) / len(scored), abs=1e-8)
            both = 0 < r["positives"] < r["rows"]
            assert r["auc"] == (pytest.approx(pairwise_auc(scored)) if both else None)


def isotonic(points: list[tuple[float, float, int]]) -> list[float]:
    """Least-squares non-decreasing values at ascending points ``(x, y, weight)``."""
    blocks: list[list[float]] = []
    for _, y, n in points:
        blocks.append([y, n, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            y1, n1, k1 = blocks.pop()
            y0, n0, k0 = blocks.pop()
            blocks.append([(y0 * n0 + y1 * n1) / (n0 + n1), n0 + n1, k0 + k1])
    return [y for y, _, k in blocks for _ in range(k)]


def test_calibration_is_the_least_squares_monotone_fit(spark, tiny, pairs):
    found = {r["obs_id"]: r for r in feed_jobs.calibrate_feed_scores(spark, tiny).collect()}
    model = plain_model(tiny, 3)
    seen = newest(read(tiny, "observations"), "obs_id", "sent_at")
    at = defaultdict(list)
    for row, y in pairs:
        at[round(margin(row, model), 9)].append(y)
    points = [(x, sum(ys) / len(ys), len(ys)) for x, ys in sorted(at.items())]
    fitted = isotonic(points)
    assert set(found) == set(seen)
    for i, row in seen.items():
        x = margin(row, model)
        assert found[i]["sent_at"] == row["sent_at"]
        assert found[i]["prediction"] == pytest.approx(probability(x), abs=1e-6)
        assert found[i]["calibrated"] == pytest.approx(np.interp(round(x, 9), [p[0] for p in points], fitted), abs=1e-6)
    mean = sum(found[row["obs_id"]]["calibrated"] for row, _ in pairs) / len(pairs)
    assert mean == pytest.approx(sum(y for _, y in pairs) / len(pairs))


def path_of(row: dict, model, tree: int) -> list[int]:
    features, trees, _ = model
    nodes, path = trees[tree], [0]
    while nodes[path[-1]]["feature"] is not None:
        column, key = features[nodes[path[-1]]["feature"]]
        path.append(2 * path[-1] + (2 if row[column] == key else 1))
    return path


def test_contributions_follow_the_mean_leaves_along_the_path(spark, tiny):
    current = newest(read(tiny, "specimens"), "specimen_id", "recorded_at")
    found = defaultdict(dict)
    for r in explain_jobs.explain_spot_checks(spark, tiny).collect():
        found[r["check_id"]][r["column_name"]] = r
    checks = {c["check_id"]: c for c in read(tiny, "spot_checks")}
    assert set(found) == {i for i, c in checks.items() if c["model_id"] in (1, 2, 3, 4) and c["specimen_id"] in current}
    for i, parts in found.items():
        row, model = current[checks[i]["specimen_id"]], plain_model(tiny, checks[i]["model_id"])
        assert all(r["value"] == row[c] for c, r in parts.items())
        total = next(iter(parts.values()))["base"] + sum(r["contribution"] for r in parts.values())
        assert total == pytest.approx(margin(row, model), abs=1e-7)

    model = plain_model(tiny, 2)
    features, trees, _ = model
    means = []
    for t, nodes in trees.items():
        reached = defaultdict(list)
        for row in current.values():
            path = path_of(row, model, t)
            for n in path:
                reached[n].append(nodes[path[-1]]["leaf"])
        means.append({n: sum(v) / len(v) for n, v in reached.items()})
    for i in [i for i in found if checks[i]["model_id"] == 2]:
        want = dict.fromkeys(FEATURE_COLUMNS, 0.0)
        for t, nodes in trees.items():
            path = path_of(current[checks[i]["specimen_id"]], model, t)
            for s, child in zip(path, path[1:]):
                want[features[nodes[s]["feature"]][0]] += means[t][child] - means[t][s]
        assert {c: r["contribution"] for c, r in found[i].items()} == pytest.approx(want, abs=1e-8)


def test_cover_sums_the_hessians_at_a_features_splits(spark, tiny):
    found = [r for r in explain_jobs.feature_importance_cover(spark, tiny).collect() if r["model_id"] == 4]
    rows = [r for r in newest(read(tiny, "specimens"), "specimen_id", "recorded_at").values() if r["class"] in ("e", "p")]
    model = plain_model(tiny, 4)
    features, trees, base = model
    cover, splits = defaultdict(float), defaultdict(int)
    for nodes in trees.values():
        for node in nodes.values():
            splits[node["feature"]] += 1
    for row in rows:
        total = base
        for t in sorted(trees):
            path, p = path_of(row, model, t), probability(total)
            for n in path[:-1]:
                cover[trees[t][n]["feature"]] += p * (1 - p)
            total += trees[t][path[-1]]["leaf"]
    ranked = sorted(features, key=lambda f: (-round(cover[f], 6), f))
    assert [r["feature"] for r in sorted(found, key=lambda r: r["rank"])] == ranked
    for r in found:
        f = r["feature"]
        assert (r["column_name"], r["key"], r["splits"]) == (*features[f], splits[f])
        assert r["total_cover"] == pytest.approx(cover[f])
        assert r["mean_cover"] == (pytest.approx(cover[f] / splits[f]) if splits[f] else None)


def test_an_updated_model_keeps_its_trees_and_fits_the_feed_better(spark, tiny, pairs):
    out = work_path(spark, "updated")
    new = feed_jobs.update_model_from_feed(spark, tiny, output=out).collect()
    old = plain_model(tiny, 2)
    assert {r["tree"] for r in new} == {2, 3}
    updated = plain_model(published_folder(spark, f"{out}/model"), 5)
    assert updated[0] == old[0] and len(updated[1]) == 4
    root = next(r for r in new if (r["tree"], r["node"]) == (2, 0))

    # The first new root has the greatest gain over the stored model's margins.
    slopes = [(row, probability(margin(row, old)) - y, probability(margin(row, old))) for row, y in pairs]
    g, h = sum(s for _, s, _ in slopes), sum(p * (1 - p) for _, _, p in slopes)
    gains = {}
    for f, (column, key) in old[0].items():
        gl = sum(s for row, s, _ in slopes if row[column] == key)
        hl = sum(p * (1 - p) for row, _, p in slopes if row[column] == key)
        if hl >= 1 and h - hl >= 1:
            gains[f] = round(0.5 * (gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)), 9)
    assert root["feature"] == min(gains, key=lambda f: (-gains[f], f))
    assert root["gain"] == pytest.approx(max(gains.values()))
    loss = lambda model: sum(-math.log(probability(margin(r, model) * (1 if y else -1))) for r, y in pairs)
    assert loss(updated) < loss(old)


def test_csv_files_are_scored_by_their_own_headers(spark, tiny, tmp_path):
    # Invented uploads: another order of columns, a byte-order mark, quotes, a blank line and a short line.
    (tmp_path / "a.csv").write_bytes('\ufeffspecimen_id,cap_shape,cap_color\r\n7,x,n\r\n\r\n7,x,n\r\n8,x\r\n'.encode())
    (tmp_path / "b.csv").write_bytes('cap_color,specimen_id,cap_shape\n"n","a ""b"", c ",x\n,,\n'.encode())
    found = scoring_jobs.score_csv_files_sql(spark, str(tmp_path), tiny).collect()
    model = plain_model(tiny, 3)
    known = probability(margin({"cap_shape": "x", "cap_color": "n"}, model))
    want = [("a.csv", "7", known), ("a.csv", "7", known), ("b.csv", 'a "b", c ', known), ("b.csv", None, probability(margin({}, model)))]
    order = lambda r: (r[0], r[1] or "")
    for got, expected in zip(sorted(found, key=order), sorted(want, key=order), strict=True):
        assert tuple(got)[:2] == expected[:2] and got[2] == pytest.approx(expected[2], abs=1e-6)


def test_scores_meet_their_confirmations_in_any_order(spark, tmp_path):
    day = lambda d: dt.datetime(2025, 1, d)
    run = str(tmp_path)
    schema = "obs_id long, confirmed_at timestamp_ntz, class string"
    arrivals = [[(1, day(3), "p"), (2, day(3), "e")], [(1, day(2), "e"), (2, day(5), None), (2, day(5), None), (9, day(1), "e")]]
    for rows in arrivals:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{run}/feed")
        stream = spark.readStream.schema(schema).parquet(f"{run}/feed")
        observation_streams.upsert_latest_confirmations(stream, f"{run}/truths", f"{run}/checkpoint").awaitTermination()
    scores = [(i, day(1), 4, 0.5) for i in (1, 2, 3)]
    upsert_latest(
        spark, spark.createDataFrame(scores, "obs_id long, sent_at timestamp_ntz, site_id long, prediction float"), f"{run}/scores", "obs_id", "sent_at"
    )
    found = observation_streams.read_confirmed_scores(spark, f"{run}/scores", f"{run}/truths").collect()
    assert sorted(map(tuple, found)) == [(1, day(1), 0.5, day(3), "p"), (2, day(1), 0.5, day(5), None)]
