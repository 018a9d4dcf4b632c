"""tessera: Spark jobs for text classification, phrase finding and local graph ranking.

Every job is a function from DataFrames to DataFrames.  Models are ordinary
tables, parameters are function arguments, and planning and execution are left
to Spark (Catalyst, adaptive query execution and whole-stage code generation).
"""

__version__ = "0.1.0"
