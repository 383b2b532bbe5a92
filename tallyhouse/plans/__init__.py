"""Batch jobs, grouped by business area.

A job is a function ``job(spark, source, **options) -> DataFrame`` that processes all tenants at
once. Jobs that can be expressed in plain SQL have an equivalent ``<job>.sql`` next to their code.
"""
