"""Column expressions of the logistic model: margin, probability, loss and gradient weight."""

from raresignal.functions.logistic import (
    encode_label,
    feature_cols,
    coef_cols,
    margin_expr,
    sigmoid,
    stable_log_loss,
    gradient_weight,
    outcome_tag,
    pack_array,
    unpack_array,
)

__all__ = [
    "encode_label",
    "feature_cols",
    "coef_cols",
    "margin_expr",
    "sigmoid",
    "stable_log_loss",
    "gradient_weight",
    "outcome_tag",
    "pack_array",
    "unpack_array",
]
