"""Sessionise taxi ride telemetry using the same rules for batch and streaming data."""

from tripfold.jobs.ingest import run_batch_session_job
from tripfold.operators.decoding import (
    accepted_events,
    decode_messages,
    refused_messages,
)
from tripfold.operators.sessions import SessionRules
from tripfold.operators.summaries import RideSessions
from tripfold.streaming.session_job import SessionJob, run_session_job

__all__ = [
    "RideSessions",
    "SessionJob",
    "SessionRules",
    "accepted_events",
    "decode_messages",
    "refused_messages",
    "run_batch_session_job",
    "run_session_job",
]
