"""PII detection using weak supervision. Text is processed only with Spark SQL functions.

``kinds`` defines what to detect, ``labelers`` vote on ambiguous candidates, ``model`` estimates
labeler accuracy from the votes, and ``spans`` detects and redacts PII.
"""
