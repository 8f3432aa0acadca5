"""raresignal: rare-event (fraud) classification with ridge-penalised logistic models on Spark.

The package loads labelled transactions, assigns folds, trains ridge-penalised logistic
models by full-batch gradient descent (many models per pass over the data), tunes the
penalty by cross-validation, scores tables in bulk and evaluates the results with exact,
distributed ROC and precision-recall AUC.  All row-level work is built from Spark SQL
expressions; the driver only ever holds model coefficients and small summaries.

Layout:

* ``sources``   - readers and validators for transactions, raw fold files, models, sweep logs.
* ``functions`` - column expressions: margin, probability, stable loss, gradient weight.
* ``operators`` - reusable DataFrame operators: trainer, AUC, curves, folds, line search.
* ``plans``     - end-to-end jobs (tuning, refit-and-test, evaluation, reports).
* ``streaming`` - Structured Streaming jobs over landing folders of the transaction feed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
