"""Helpers for building small tree models in tests."""

from dataclasses import replace

from pyspark.sql import SparkSession

from txrisk.functions.policy import Thresholds
from txrisk.models.bundle import Model
from txrisk.models.calibration import Calibration
from txrisk.models.forest import Forest
from txrisk.operators.encoding import Encoders
from txrisk.schema import TABLE_SCHEMAS
from txrisk.session import create_df_from_records


def leaf(value: float, cover: int = 10) -> dict:
    return {"node_value": value, "cover": cover}


def split(
    feature: str,
    threshold: float,
    left: dict,
    right: dict,
    missing_type="nan",
    default_left=True,
) -> dict:
    cover = left["cover"] + right["cover"]
    value = (
        left["node_value"] * left["cover"] + right["node_value"] * right["cover"]
    ) / cover
    rule = {
        "feature": feature,
        "threshold": threshold,
        "missing_type": missing_type,
        "default_left": default_left,
    }
    return leaf(value, cover) | rule | {"children": (left, right)}


def build_forest(
    spark: SparkSession, trees: list[dict], feature_names: list[str]
) -> Forest:
    defaults = {
        "feature": "",
        "threshold": 0.0,
        "missing_type": "none",
        "default_left": False,
        "gain": 1.0,
    }
    records = []
    for tree_no, root in enumerate(trees):
        nodes = [root]
        for node_no, node in enumerate(nodes):
            child_links = {
                "left_node": len(nodes),
                "right_node": len(nodes) + 1,
                "is_leaf": "children" not in node,
            }
            records.append(
                defaults | node | child_links | {"tree_no": tree_no, "node_no": node_no}
            )
            nodes += node.get("children", ())
    return Forest.collect(
        create_df_from_records(spark, records, TABLE_SCHEMAS["model_nodes"]),
        feature_names,
    )


def build_tiny_model(spark: SparkSession, offset: float = 0.0, **overrides) -> Model:
    """Build a two-tree model that assigns higher risk to cards used in the last hour and to one specific device."""
    trees = [
        split("card1_cnt_1h", 0.5, leaf(-3 + offset), leaf(offset)),
        split("device_info_te", 0.5, leaf(0.0), leaf(2.0)),
    ]
    encoding = {"feature": "device_info_te", "category_key": " Télé ", "encoded": 0.9}
    encodings_df = create_df_from_records(
        spark, [encoding], TABLE_SCHEMAS["model_encoders"]
    )
    forest = build_forest(
        spark, trees, ["transaction_amt", "card1_cnt_1h", "device_info_te"]
    )
    model = Model(
        "",
        forest,
        Encoders(encodings_df, 0.03),
        Calibration((0.0, 1.0), (0.0, 1.0)),
        Thresholds(0.4, float("inf")),
    )
    return replace(model, **overrides)
