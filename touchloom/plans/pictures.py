"""Archive generated images to permanent storage before their URLs expire."""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom import schemas
from touchloom.functions.text import null_to_empty
from touchloom.models import Fetcher, FetchRequest
from touchloom.operators.answers import ResponseCache, failed, filter_successful
from touchloom.operators.lookup import LookupTable
from touchloom.sources.files import resolve_arrow_path
from touchloom.sources.tables import Table

logger = logging.getLogger(__name__)

ARCHIVED_FEEDBACK_SCHEMA = f"{schemas.FEEDBACK}, outcome string, image_bytes bigint"
FAILED_URL_SCHEMA = "imageurl string, attempts int, error string"


@dataclass(frozen=True)
class Archive:
    """A ``folder`` of images named by SHA-256 hash and served from the base URL ``address``."""

    folder: str
    address: str

    def filled_by(self, fetcher: Fetcher) -> Fetcher:
        """Wrap ``fetcher`` to store each image and return its file name and size as JSON."""

        def connect() -> Callable[[FetchRequest], str]:
            fetch, (filesystem, folder) = fetcher.connect(), resolve_arrow_path(
                self.folder
            )
            filesystem.create_dir(folder)

            def fetch_and_store(request: FetchRequest) -> str:
                image_data = fetch(request)
                temp_path = f"{folder}/_{uuid.uuid4().hex}"
                filename = f"{hashlib.sha256(image_data).hexdigest()}.png"
                if not filesystem.get_file_info(f"{folder}/{filename}").is_file:
                    with filesystem.open_output_stream(
                        temp_path, compression=None
                    ) as file:
                        file.write(image_data)
                    filesystem.move(temp_path, f"{folder}/{filename}")
                return json.dumps(
                    {"file": {"name": filename, "bytes": len(image_data)}}
                )

            return fetch_and_store

        return replace(
            fetcher, name=f"{fetcher.name} into {self.folder}", connect=connect
        )


def archive_images(
    feedback: DataFrame,
    table_folder: str,
    work_folder: str,
    run_id: str,
    archive: Archive,
    fetcher: Fetcher,
) -> DataFrame:
    """Archive the images and overwrite the table with ``feedback``, using the archived URLs.

    Each distinct URL is fetched once, even across restarts. ``outcome`` is 'no_image', 'kept'
    (already in the archive), 'archived' or 'failed'. If a download fails, the row keeps its
    original URL and the error is written to the ``failed`` table in the work folder.
    """
    spark = feedback.sparkSession
    table = Table(spark, table_folder, ARCHIVED_FEEDBACK_SCHEMA)
    if not table.has(run_id):
        is_missing = null_to_empty("imageurl") == ""
        is_already_archived = F.col("imageurl").startswith(archive.address)
        urls = (
            feedback.filter(~is_missing & ~is_already_archived)
            .select("imageurl")
            .distinct()
        )
        requests = urls.withColumn(
            "request", F.struct(F.col("imageurl").alias("address"))
        )
        cache = ResponseCache(f"{work_folder}/fetched", run_id)
        responses = cache.ask(requests, archive.filled_by(fetcher), "$.file")
        Table(spark, f"{work_folder}/failed", FAILED_URL_SCHEMA).replace(
            failed(responses), run_id
        )

        file_info = F.from_json("result", "name string, bytes bigint").alias("file")
        archive_lookup = LookupTable(
            filter_successful(responses).select("imageurl", file_info), ["imageurl"]
        )
        outcome = F.when(is_missing, "no_image").when(is_already_archived, "kept")
        column_updates = {
            "imageurl": F.coalesce(
                F.concat(F.lit(archive.address), "file.name"), "imageurl"
            ),
            "outcome": outcome.when(F.col("file").isNull(), "failed").otherwise(
                "archived"
            ),
            "image_bytes": F.col("file.bytes"),
        }
        table.replace(archive_lookup.join(feedback).withColumns(column_updates), run_id)
        logger.info("Archive %s: %d pictures stored", run_id, archive_lookup.row_count)
    return table.read_load(run_id)
