"""Audits of the publish run log.

``runs`` has one row per submission: ``run_id``, ``submitted_at``, the job's six raw parameters,
and ``exit_code``, which is 0 for success and null if none was recorded.
"""
