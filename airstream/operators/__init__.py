"""DataFrame -> DataFrame operators of the pipeline.

Operators never collect data rows to the driver and keep no state in
Python; they only declare plans that Catalyst optimises.
"""
