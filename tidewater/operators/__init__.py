"""Relational building blocks composed by the jobs in ``tidewater.plans``."""
