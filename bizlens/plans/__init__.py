"""Reports, one module per business domain.

Every public report is a function ``name(spark, data_dir, ...)`` returning a
lazy DataFrame; keyword parameters carry the business constants (dates,
thresholds, k) with their usual values as defaults.
"""
