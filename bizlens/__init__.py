"""bizlens: business analytics on Spark DataFrames.

The package turns six kinds of operational tables (diner loyalty, pizza
delivery, subscription plan changes, account ledgers, weekly retail sales and
shop clickstream) into reports. Every report is a function of
``(spark, data_dir)`` that reads the raw Parquet tables with declared schemas
and returns a lazy DataFrame, so Catalyst sees the whole plan and can push
filters into the scans, prune columns and pick join strategies.

Layout:

* ``sources``   - declared schemas, table readers, output-table writers and
                  the small fixed catalogues (plans, event types, campaigns).
* ``functions`` - column expressions: exact rounding, text cleaning, calendar
                  fields.
* ``operators`` - domain-neutral DataFrame operators (as-of join, interval
                  join, top-k, state spells, before/after, funnels, month-end
                  balances, exact percentiles, keyed table merges).
* ``plans``     - the reports, one module per business domain.
* ``streaming`` - continuously maintained reports over the event stream.
"""

__version__ = "0.1.0"
