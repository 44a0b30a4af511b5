"""The configured pods: which books are read and who the principal is."""

from __future__ import annotations

from pyspark.sql import DataFrame

from podrisk.session import broadcast_if_small

DESK, PRINCIPAL = "desk", "principal"


def pod_table(desk_pods: DataFrame) -> DataFrame:
    """``pod, kind``: the configured pods, marked for broadcast while they are few."""
    pods = desk_pods.select("pod", "kind")
    return broadcast_if_small(pods.where(pods.kind.isin(DESK, PRINCIPAL)))
