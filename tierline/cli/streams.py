"""CLI command to run a streaming job."""

from argparse import Namespace

from tierline.cli.options import add_job, rows, weights
from tierline.operators.range_log import published_cuts
from tierline.schemas import RANGE_LOG
from tierline.session import build_session
from tierline.streaming.centres import CentreStream
from tierline.streaming.ingest import FileIngestStream, DeduplicationStream
from tierline.streaming.inputs import parquet_stream, text_line_stream
from tierline.streaming.job import WeightedStreamingJob
from tierline.streaming.members import MemberFreqStream, TierStream
from tierline.streaming.totals import DailyActivityStream, SubjectTotalsStream
from tierline.workspace import materialise

JOBS = {
    "file-ingest": FileIngestStream,
    "repeat-filter": DeduplicationStream,
    "daily-activity": DailyActivityStream,
    "subject-totals": SubjectTotalsStream,
    "member-freq": MemberFreqStream,
    "tiers": TierStream,
    "centres": CentreStream,
}


def add_commands(subparsers) -> None:
    parser = add_job(subparsers, "stream", stream, [])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="text files for file-ingest, else Parquet",
    )
    parser.add_argument(
        "--weights", metavar="TABLE", help="for the jobs that weigh activity"
    )
    parser.add_argument("--ranges", metavar="TABLE", help="the range log, for tiers")
    parser.add_argument(
        "--interval",
        help='such as "5 minutes"; without it the job stops when it has caught up',
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        metavar="N",
        help="about how much input one batch may take",
    )


def stream(arguments: Namespace) -> None:
    """Incrementally update a table as new files arrive in the input directory."""
    job_cls, job_kwargs = JOBS[arguments.job], {}
    if issubclass(job_cls, WeightedStreamingJob):
        job_kwargs["weights"] = weights(arguments)
    if job_cls is TierStream:
        job_kwargs["cuts"] = materialise(
            published_cuts(rows(arguments, "ranges", RANGE_LOG))
        )
    spark = build_session()
    read_stream = text_line_stream if job_cls is FileIngestStream else parquet_stream
    stream_df = read_stream(spark, arguments.input, batch_bytes=arguments.batch_bytes)
    job_cls(spark, arguments.output, **job_kwargs).start(
        stream_df, arguments.interval
    ).awaitTermination()
