"""Scoring with a given linear model as plain column expressions.

A fixed model (intercept and 76 weights in feature order) scores flows with
one JVM expression: margin = b + sum(w_i * x_i), probability = 1 / (1 +
exp(-margin)), prediction = 1 when probability > 0.5.  No model object, UDF
or Python worker is involved, so scoring stays inside whole-stage codegen and
works the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsight.schema import FEATURES


@dataclass(frozen=True)
class LinearModel:
    intercept: float
    weights: tuple[float, ...]

    def __post_init__(self):
        if len(self.weights) != len(FEATURES):
            raise ValueError(f"a flow model needs {len(FEATURES)} weights, got {len(self.weights)}")

    def margin(self, features: list[Column]) -> Column:
        """b + sum(w_i * x_i) over features given as columns (cast to double)."""
        total = F.lit(float(self.intercept))
        for w, x in zip(self.weights, features):
            if w != 0.0:
                total = total + F.lit(float(w)) * x.cast("double")
        return total

    def probability(self, features: list[Column]) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin(features)))

    def margin_sql(self, feature_sql: list[str]) -> str:
        """The margin as SQL text, for SQL statements of the same scoring."""
        terms = [repr(float(self.intercept))]
        terms += [f"{float(w)!r} * CAST({x} AS DOUBLE)" for w, x in zip(self.weights, feature_sql) if w != 0.0]
        return " + ".join(terms)


def prediction_from_probability(p: Column, threshold: float = 0.5) -> Column:
    return F.when(p > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))


# The deployed tunnel model: elastic-net logistic regression coefficients on
# the 76 raw features, as fitted by the trainer (seed 1337, 100 iterations,
# regularization 0.02, mixing 0.8) on a capture of 50,600 flows, rounded to six
# significant digits.  Most weights are zero: the L1 part keeps few features.
DEFAULT_INTERCEPT = -6.56462
DEFAULT_WEIGHTS: tuple[float, ...] = (
    1.1479e-09,  # flow_duration
    0.0,  # total_fwd_packet
    0.0,  # total_bwd_packets
    0.0,  # total_length_of_fwd_packet
    0.0,  # total_length_of_bwd_packet
    0.00145468,  # fwd_packet_length_max
    0.0,  # fwd_packet_length_min
    0.00552571,  # fwd_packet_length_mean
    0.000123724,  # fwd_packet_length_std
    0.0,  # bwd_packet_length_max
    0.0,  # bwd_packet_length_min
    0.000689313,  # bwd_packet_length_mean
    0.0,  # bwd_packet_length_std
    0.0,  # flow_bytes_s
    0.0,  # flow_packets_s
    0.0,  # flow_iat_mean
    0.0,  # flow_iat_std
    0.0,  # flow_iat_max
    0.0,  # flow_iat_min
    0.0,  # fwd_iat_total
    0.0,  # fwd_iat_mean
    0.0,  # fwd_iat_std
    0.0,  # fwd_iat_max
    0.0,  # fwd_iat_min
    0.0,  # bwd_iat_total
    0.0,  # bwd_iat_mean
    0.0,  # bwd_iat_std
    0.0,  # bwd_iat_max
    0.0,  # bwd_iat_min
    0.0,  # fwd_psh_flags
    0.0,  # bwd_psh_flags
    0.0,  # fwd_urg_flags
    0.0,  # bwd_urg_flags
    0.0,  # fwd_header_length
    0.0,  # bwd_header_length
    0.0,  # fwd_packets_s
    0.0,  # bwd_packets_s
    0.0,  # packet_length_min
    0.000505147,  # packet_length_max
    0.00294021,  # packet_length_mean
    0.0,  # packet_length_std
    0.0,  # packet_length_variance
    0.0,  # fin_flag_count
    0.0,  # syn_flag_count
    0.0,  # rst_flag_count
    0.0,  # psh_flag_count
    0.0,  # ack_flag_count
    0.0,  # urg_flag_count
    0.0,  # cwe_flag_count
    0.0,  # ece_flag_count
    0.0,  # down_up_ratio
    0.0,  # average_packet_size
    0.00552571,  # fwd_segment_size_avg
    0.000689313,  # bwd_segment_size_avg
    0.0,  # fwd_bytes_bulk_avg
    0.0,  # fwd_packet_bulk_avg
    0.0,  # fwd_bulk_rate_avg
    0.0,  # bwd_bytes_bulk_avg
    0.0,  # bwd_packet_bulk_avg
    0.0,  # bwd_bulk_rate_avg
    0.0,  # subflow_fwd_packets
    0.0,  # subflow_fwd_bytes
    0.0,  # subflow_bwd_packets
    0.0,  # subflow_bwd_bytes
    0.0,  # fwd_init_win_bytes
    0.0,  # bwd_init_win_bytes
    0.0,  # fwd_act_data_pkts
    0.0,  # fwd_seg_size_min
    0.0,  # active_mean
    0.0,  # active_std
    0.0,  # active_max
    0.0,  # active_min
    0.0,  # idle_mean
    0.0,  # idle_std
    0.0,  # idle_max
    0.0,  # idle_min
)
DEFAULT_MODEL = LinearModel(DEFAULT_INTERCEPT, DEFAULT_WEIGHTS)
