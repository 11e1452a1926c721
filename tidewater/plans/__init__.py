"""End-to-end jobs and reports over the raw tables.

Every public function taking ``(spark, root)`` reads the raw tables in folder
``root`` and returns one result DataFrame; jobs that write tables do so under a
fresh folder below the session's checkpoint folder.
"""
