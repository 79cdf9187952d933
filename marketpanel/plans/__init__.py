"""Jobs over one folder of landed tables.

Every public job takes ``(spark, data_dir)`` and returns a DataFrame; jobs
that publish tables write them under the session's warehouse root (see
``marketpanel.session``) and return the stored rows.
"""
