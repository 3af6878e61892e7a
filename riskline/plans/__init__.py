"""End-to-end jobs. Each job reads its tables from a folder and returns a DataFrame.

Tables are ``<tables_dir>/<name>.parquet`` for ``patient_records``,
``intake_messages`` and ``prediction_log``. Jobs that fit or save state
write it under the session's checkpoint folder.
"""
