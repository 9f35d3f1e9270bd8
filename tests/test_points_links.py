import math

import numpy as np
import pandas as pd
import pytest

from rivulet.plans import links
from tests.oracle import duck


def _numpy_kmeans(root, rounds=10):
    p = duck(root, "SELECT point_id, x, y FROM geo_points")
    ok = p.x.notna() & p.y.notna() & np.isfinite(p.x.fillna(0)) & np.isfinite(p.y.fillna(0))
    xy = p.loc[ok, ["x", "y"]].to_numpy()
    c = duck(root, "SELECT centroid_id, x, y FROM seed_centroids ORDER BY centroid_id")
    ids, cen = c.centroid_id.to_numpy(), c[["x", "y"]].to_numpy()
    counts = None
    for _ in range(rounds):
        d = np.sqrt(((xy[:, None, :] - cen[None, :, :]) ** 2).sum(axis=2))
        lab = d.argmin(axis=1)
        keep = [j for j in range(len(ids)) if (lab == j).any()]
        counts = [int((lab == j).sum()) for j in keep]
        cen = np.array([xy[lab == j].mean(axis=0) for j in keep])
        ids = ids[keep]
    return p, ok, ids, cen, counts


def test_pagerank_matches_power_iteration(spark, any_root):
    root = any_root
    e = duck(root, "SELECT DISTINCT src, dst FROM page_links")
    pages = sorted(set(e.src) | set(e.dst))
    idx = {p: i for i, p in enumerate(pages)}
    n = len(pages)
    out = np.zeros(n)
    for s in e.src:
        out[idx[s]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(30):
        contrib = np.zeros(n)
        for s, d in zip(e.src, e.dst):
            contrib[idx[d]] += r[idx[s]] / out[idx[s]]
        r = 0.15 / n + 0.85 * (contrib + r[out == 0].sum() / n)
    got = links.pagerank(spark, root).toPandas()
    got = got.set_index("page_id").loc[pages, "rank"].to_numpy()
    assert np.allclose(got, r, rtol=1e-9, atol=1e-12)
    assert math.isclose(got.sum(), 1.0, rel_tol=1e-9)
