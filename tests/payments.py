"""Synthetic payment data and a brute-force reference implementation of the history features."""

import math
import random
import statistics
from fractions import Fraction

from txrisk.schema import WINDOWS

SCHEMA = """transaction_id bigint, transaction_dt bigint, transaction_amt double, is_fraud bigint, product_cd string,
    card1 bigint, addr1 double, d1 double, p_emaildomain string, r_emaildomain string, device_info string"""

HOT_CARD_ID = 7


def make_payments(count: int, seed: int = 0) -> list[dict]:
    """Generate skewed payments: about half belong to one card and a third to one pseudo-user.

    Many have tied timestamps or fall on a window boundary.
    """
    rng = random.Random(seed)
    payments = []
    for transaction_id in rng.sample(range(10 * count), count):
        dt = rng.choice(
            [
                800_000,
                3_600 * rng.randrange(600),
                3_600 * rng.randrange(600) + rng.choice([0, 1]),
            ]
        )
        skew_sample = rng.random()
        payments.append(
            {
                "transaction_id": transaction_id,
                "transaction_dt": dt,
                "transaction_amt": rng.choice(
                    [29.99, round(rng.lognormvariate(4, 1.5), 3) + 0.5]
                ),
                "is_fraud": int(rng.random() < 0.2),
                "product_cd": rng.choice("WCRHS"),
                "card1": HOT_CARD_ID if skew_sample < 0.5 else rng.randrange(20, 35),
                "addr1": (
                    None
                    if skew_sample < 0.34
                    else rng.choice([None, 100.5, 101.5, 102.0])
                ),
                "d1": (
                    None
                    if skew_sample < 0.34
                    else rng.choice([None, dt // 86_400 + 2.5])
                ),
                "p_emaildomain": rng.choice(
                    [None, "a.example", "A.example", "a.example ", ""]
                ),
                "device_info": rng.choice(
                    [None, None, "Tél", "Tél", f"phone {rng.randrange(30)}"]
                ),
            }
        )
    return payments


def position(payment: dict) -> tuple[int, int]:
    return payment["transaction_dt"], payment["transaction_id"]


def uid(payment: dict) -> str:
    region = "na" if payment["addr1"] is None else round(payment["addr1"])
    first_seen_day = (
        "na"
        if payment["d1"] is None
        else math.floor(payment["transaction_dt"] // 86_400 - payment["d1"])
    )
    return f"{payment['card1']}_{region}_{first_seen_day}"


def compute_expected_history(payment: dict, payments: list[dict]) -> dict:
    event_time = payment["transaction_dt"]
    amount = payment["transaction_amt"]
    card_history = [
        other
        for other in payments
        if other["card1"] == payment["card1"] and position(other) < position(payment)
    ]
    user_history = [other for other in card_history if uid(other) == uid(payment)]
    features = {}
    for entity, history in (("card1", card_history), ("uid", user_history)):
        for window, seconds in WINDOWS.items():
            window_amounts = [
                other["transaction_amt"]
                for other in history
                if other["transaction_dt"] >= event_time - seconds
            ]
            features |= {
                f"{entity}_cnt_{window}": len(window_amounts),
                f"{entity}_amt_{window}": math.fsum(window_amounts),
            }
        features[f"{entity}_n_prev"] = len(history)
        features[f"{entity}_secs_since_last"] = min(
            (event_time - other["transaction_dt"] for other in history), default=None
        )

    amounts = [Fraction(repr(other["transaction_amt"])) for other in user_history]
    mean = float(statistics.mean(amounts)) if amounts else None
    variance = statistics.variance(amounts) if len(amounts) > 1 else None
    stddev = (
        None if variance is None else math.sqrt(variance) if variance >= 1e-6 else 0.0
    )
    features |= {
        "uid_amt_mean_prev": mean,
        "uid_amt_std_prev": stddev,
        "uid_amt_to_mean": amount / mean if mean else None,
        "uid_amt_zscore": None if stddev is None else (amount - mean) / (stddev + 1),
    }
    for kind, column in (("device", "device_info"), ("email", "p_emaildomain")):
        seen_values = {other[column] for other in user_history} - {None}
        features[f"uid_n_{kind}s_prev"] = len(seen_values)
        is_comparable = user_history and payment[column] is not None
        features[f"uid_{kind}_is_new"] = (
            int(payment[column] not in seen_values) if is_comparable else None
        )
    return features
