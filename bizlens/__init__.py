"""bizlens: business analytics jobs on Spark DataFrames.

Each job reads raw tables as the source systems deliver them, cleans them with
built-in Spark expressions and returns a lazy DataFrame.  Jobs are grouped by
business domain under :mod:`bizlens.plans`; reusable building blocks live in
:mod:`bizlens.functions` (column expressions), :mod:`bizlens.operators`
(DataFrame -> DataFrame transforms), :mod:`bizlens.sources` (schemas, readers
and writers) and :mod:`bizlens.streaming` (incremental jobs).
"""

__version__ = "0.1.0"
