"""Shared constants and defaults of the modelling workflow."""

from __future__ import annotations

# Model inputs, in model order: the 28 anonymised components, then the amount in hundreds.
FEATURE_NAMES: tuple[str, ...] = tuple(f"v{i}" for i in range(1, 29)) + ("amount_100",)
N_FEATURES = len(FEATURE_NAMES)

# Fold layout of the transaction table: folds 0-3 are for development, fold 4 is the test fold.
DEV_FOLDS: tuple[int, ...] = (0, 1, 2, 3)
TEST_FOLD = 4
ALL_FOLDS: tuple[int, ...] = (0, 1, 2, 3, 4)

# Gradient-descent defaults: step gain / k**power, stop once the gradient norm is at most eps.
DEFAULT_GAIN = 0.001
DEFAULT_POWER = 0.2
DEFAULT_EPS = 0.01
DEFAULT_MAX_ITER = 100

# Backtracking line search: sufficient-decrease factor, shrink factor and number of candidates.
LINE_SEARCH_A = 0.2
LINE_SEARCH_B = 0.6
LINE_SEARCH_STEPS = 40

# Probability threshold grid of the ROC / precision-recall curve: tau = i * 0.01, i = 0 .. 99.
CURVE_POINTS = 100

# Largest model table that is shipped to every task as a broadcast.
MAX_BROADCAST_MODELS = 20_000
