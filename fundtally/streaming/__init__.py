"""Structured Streaming jobs over the ledger and its corrections.

Each job processes the available files, stops and returns its persisted result. Rerunning with the same
``out_dir`` resumes from the checkpoint. Use a ``TriggerConfig`` to limit the batch size or keep the job running.

Postings can arrive months late and none may be dropped, so there are no watermarks. Instead, state that grows
with the ledger is stored in tables rather than executor memory. Every write is keyed by batch ID, so replaying a
batch after a failure is idempotent. Each batch appends its changes and looks up only its own keys, so its cost
does not grow with the history.
"""
