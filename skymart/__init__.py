"""skymart: Spark-native analytics over aircraft position snapshots.

Raw JSON snapshots are landed by fetch date, decoded into typed observations,
modelled as a star schema (aircraft and time dimensions, one fact per
observation) and summarised into traffic KPIs and dashboard datasets. Every
step is a DataFrame transformation, so Spark plans, partitions and shuffles
the work; I/O lives at the edges in :mod:`skymart.sources` and
:mod:`skymart.plans`.
"""

__all__ = ["schema"]
