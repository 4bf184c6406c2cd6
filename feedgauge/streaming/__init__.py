"""Structured Streaming jobs that update result tables incrementally and resume from checkpoints.

Each job stores its checkpoint, state and tables under one `output` folder; restart it with the
same folder to resume. By default a job processes all available data and returns its result
table. With a trigger interval in `every` (such as "15 minutes") it keeps running.
`files_per_batch` splits a backlog into several micro-batches. Streams that write different tables
may share a folder. `wait_minutes` can't be enabled or disabled after a stream's first run, because
it affects the structure of the state.
"""

from feedgauge.streaming.live import (
    active_users_stream_approx,
    experiment_monitor_stream,
    weekly_audience_stream,
)
from feedgauge.streaming.loading import (
    daily_slices_stream,
    log_filing_stream,
    message_export_stream,
)
from feedgauge.streaming.monitoring import (
    anomaly_alert_stream,
    bucket_metrics_stream,
    closed_bucket_alert_stream,
)

__all__ = [
    "active_users_stream_approx",
    "anomaly_alert_stream",
    "bucket_metrics_stream",
    "closed_bucket_alert_stream",
    "daily_slices_stream",
    "experiment_monitor_stream",
    "log_filing_stream",
    "message_export_stream",
    "weekly_audience_stream",
]
