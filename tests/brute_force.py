"""Brute-force reference implementations of the statistics, computed per user and per pair."""

import math
import statistics
import struct
from collections import Counter, defaultdict

import numpy as np
import xxhash

from tests.support import to_records, sql


def feed_rows(source, first_day, last_day):
    date_filter = f"time::DATE BETWEEN '{first_day}' AND '{last_day}'"
    return to_records(sql(source, f"SELECT * FROM feed_actions WHERE {date_filter}"))


def counts(rows, key=lambda row: row["user_id"]):
    """Return [likes, views] counts for each key."""
    counts_by_key = defaultdict(lambda: [0, 0])
    for row in rows:
        pair = counts_by_key[key(row)]
        pair[0] += row["action"] == "like"
        pair[1] += row["action"] == "view"
    return dict(counts_by_key)


def bucket_of(row, buckets=50):
    unsigned_hash = xxhash.xxh64_intdigest(struct.pack("<q", row["user_id"]), 42)
    return struct.unpack("<q", struct.pack("<Q", unsigned_hash))[0] % buckets


def get_slices(row):
    gender = "female" if row["gender"] == 1 else "male"
    dimensions = {"gender": gender, "os": row["os"], "age": row["age"]}
    return [
        (name, str(value)) for name, value in dimensions.items() if value is not None
    ]


def overall_rate(pairs):
    views = sum(v for _, v in pairs.values())
    return sum(likes for likes, _ in pairs.values()) / views if views else None


def rates(pairs):
    return [likes / views for likes, views in pairs.values() if views]


def smoothed_rates(pairs, added=5):
    rate = overall_rate(pairs)
    return (
        []
        if rate is None
        else [(k + added * rate) / (n + added) for k, n in pairs.values()]
    )


def student_t_p_value(t, df):
    """Compute the two-sided p-value by integrating the PDF on a grid uniform in log(x - |t|)."""
    log_grid = np.arange(-40, 40, 0.05)
    x = abs(t) + np.exp(log_grid)
    log_norm = (
        math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - math.log(df * math.pi) / 2
    )
    p = (
        2
        * 0.05
        * np.exp(log_norm - (df + 1) / 2 * np.log1p(x * x / df) + log_grid).sum()
    )
    return float(p) if p >= 1e-300 else 0.0


def welch(control, test):
    result, se_squared = {}, []
    for arm, values in (("control", control), ("test", test)):
        variance = float(statistics.variance(values)) if len(values) > 1 else None
        mean = statistics.fmean(values) if len(values) else None
        result |= {f"n_{arm}": len(values), f"mean_{arm}": mean, f"var_{arm}": variance}
        se_squared.append(None if variance is None else variance / len(values))
    if None in se_squared or not any(se_squared):
        return result | {"t_stat": None, "df": None, "p_value": None}
    t = (result["mean_control"] - result["mean_test"]) / math.sqrt(sum(se_squared))
    df = sum(se_squared) ** 2 / sum(
        e * e / (len(v) - 1) for e, v in zip(se_squared, (control, test))
    )
    return result | {"t_stat": t, "df": df, "p_value": student_t_p_value(t, df)}


def quick_welch_p(a, b):
    """Return Welch's t-test p-value for two arrays, or 1 if undefined. Used in simulations."""
    if min(len(a), len(b)) < 2 or np.ptp(a) == np.ptp(b) == 0:
        return 1.0
    se2_a = a.var(ddof=1) / len(a)
    se2_b = b.var(ddof=1) / len(b)
    df = (se2_a + se2_b) ** 2 / (
        se2_a * se2_a / (len(a) - 1) + se2_b * se2_b / (len(b) - 1)
    )
    return student_t_p_value((a.mean() - b.mean()) / math.sqrt(se2_a + se2_b), df)


def mann_whitney(control, test):
    m, n = len(control), len(test)
    result = {"n_control": m, "n_test": n, "u_stat": None, "p_value": None}
    value_counts = Counter([*control, *test])
    if m and n:
        result["u_stat"] = u = sum(
            (x > y) + (x == y) / 2 for x in control for y in test
        )
        if len(value_counts) > 1:
            tie_correction = sum(t**3 - t for t in value_counts.values()) / (
                (m + n) * (m + n - 1)
            )
            z = (max(u, m * n - u) - m * n / 2 - 0.5) / math.sqrt(
                m * n / 12 * (m + n + 1 - tie_correction)
            )
            result["p_value"] = min(math.erfc(z / math.sqrt(2)), 1.0)
    return result


def bootstrap_differences(control, test, replicates=20_000):
    """Return Poisson bootstrap rate differences (control minus test), using per-user weights."""
    rng = np.random.default_rng(1)
    sums = [
        rng.poisson(1, (replicates, len(arm))) @ np.array(list(arm.values()))
        for arm in (control, test)
    ]
    has_views = (sums[0][:, 1] > 0) & (sums[1][:, 1] > 0)
    control_rates, test_rates = (arm[has_views, 0] / arm[has_views, 1] for arm in sums)
    return control_rates - test_rates


def is_near_percentile(value, population, percentile, tolerance):
    """Check that the value's percentile rank is within `tolerance` points of `percentile`."""
    min_rank = (population < value - 1e-12).mean()
    max_rank = (population <= value + 1e-12).mean()
    return 100 * min_rank - tolerance <= percentile <= 100 * max_rank + tolerance


def select_fields(row, *names):
    return {name: row[name] for name in names}
