"""The dirty retail dataset extended with wide rows, used to detect jobs that shuffle entire raw feeds.

The large unparseable values are synthetic. Cleaning converts them to null, so no job needs to shuffle them.
"""

from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path
from random import Random

from tests.messy_shop import generate_dirty_tables
from tests.support import (
    make_customer,
    make_item,
    make_order,
    make_product,
    write_dataset,
)

_WIDE_ROWS = 200
_WIDTH = 100_000
FEED_PAYLOAD_BYTES = _WIDE_ROWS * _WIDTH


def write_wide_row_dataset(output_dir):
    tables = generate_dirty_tables(seed=1)
    rng = Random(1)

    def random_payload(width=_WIDTH):
        return "x" + rng.randbytes(width // 2).hex()

    for record_id in map("bulk{}".format, range(_WIDE_ROWS)):
        tables["raw_customers"].append(
            make_customer(record_id, signup_date=random_payload(2000))
        )
        tables["raw_products"].append(
            make_product(record_id, stock_quantity=random_payload(2000))
        )
        tables["raw_orders"].append(
            make_order(record_id, record_id, order_date=random_payload())
        )
        tables["raw_order_items"].append(
            make_item(record_id, record_id, record_id, unit_price=random_payload())
        )
    return write_dataset(output_dir, tables)


class ShuffleMeter:
    """Track the total size of shuffle files written after this meter is created.

    Spark eventually cleans up shuffle files, so poll `read` frequently.
    """

    def __init__(self, spark):
        manager = (
            spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        )
        self._folders = [Path(local_dir.getPath()) for local_dir in manager.localDirs()]
        self._earlier = set(self._files())
        self._sizes = {}

    def read(self):
        for file in set(self._files()) - self._earlier:
            with suppress(FileNotFoundError):
                self._sizes[file] = file.stat().st_size
        return sum(self._sizes.values())

    def _files(self):
        return [
            file
            for local_dir in self._folders
            for file in local_dir.glob("*/shuffle_*.data")
        ]


def run_with_shuffle_metrics(spark, actions):
    """Run named actions concurrently and return their futures and the total shuffle bytes written."""
    meter = ShuffleMeter(spark)
    with ThreadPoolExecutor(16) as pool:
        futures = {name: pool.submit(action) for name, action in actions.items()}
        while wait(futures.values(), timeout=1).not_done:
            meter.read()
    return futures, meter.read()
