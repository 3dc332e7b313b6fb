"""quire: topic analysis of review corpora on Apache Spark.

Sub-packages: ``functions`` (column expressions and the text UDFs), ``sources``
(readers and writers), ``operators`` (DataFrame-to-DataFrame steps), ``plans`` (jobs
over a folder of tables) and ``streaming`` (the delivery stream).
"""

__version__ = "0.1.0"
