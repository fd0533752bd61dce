"""Fixed-width text to validated, typed tables on Spark.

A layout (field names, widths and types) compiles into Spark column
expressions; lines are sliced by character, each field converted by its type
rule, and every record either lands in the valid output or in a reject output
that says which fields failed and why.
"""

__version__ = "0.1.0"
