"""Batch jobs, organised into one package per domain.

Modules contain DataFrame transformations. Each package's ``queries`` module binds them to the input
tables as functions of ``(spark, data_dir)``. Jobs that write output take an optional ``out_dir``,
which defaults to a new directory in the shared workspace.
"""
