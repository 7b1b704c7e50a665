"""The distinct-user estimate stays within its stated error of the exact count."""

import os

from shoptrail import queries


def test_estimate_within_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {(r["SHOPPING_ID"], r["TRANSACTION_DATE"]): r["n_users"]
             for r in queries.daily_active_users(spark, folder).collect()}
    est = {(r["SHOPPING_ID"], r["TRANSACTION_DATE"]): r["n_users_est"]
           for r in queries.approx_daily_active_users(spark, folder).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - n) / n if n else float(est[k] != 0) for k, n in exact.items()]
    assert all(v >= 0 for v in est.values())
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
