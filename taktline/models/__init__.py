"""Models that are trained on historical data and applied to the remaining data.

Per-machine, per-part and per-operator parameters are stored in DataFrames, so model size is not limited
by the memory of a single process. MLlib is used for models with few parameters.
"""
