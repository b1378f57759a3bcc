"""Column expressions: value cleaning, territorial codes and classification.

Every function here returns a built-in Spark Column, so it stays inside
whole-stage code generation; none is a Python UDF.
"""
