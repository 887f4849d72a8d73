"""Stages of the device sync pipeline: people, scope, matching, evidence, payload, gates, archive and the job."""
