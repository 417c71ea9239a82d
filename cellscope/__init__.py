"""cellscope: profiling, preparation, training and evaluation of labelled cell-image tables on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function or a ``Column -> Column``
expression; the jobs in :mod:`cellscope.plans` compose them over a folder of tables.
"""

__version__ = "0.1.0"
