"""The onboarding job over the ``vendor_files`` table and its reference tables."""

from pyspark.sql import DataFrame, SparkSession

from signyard.operators.calls import Service
from signyard.plans.addresses.queries import recorded_addresses
from signyard.plans.intake.fields import load_fields
from signyard.plans.listings.builder import Seller
from signyard.plans.listings.queries import ORGANIZATION_ID, OWNER_ID
from signyard.plans.onboarding.stages import Onboarding
from signyard.plans.profiles.queries import AS_OF, get_call_policy, get_or_create_store
from signyard.plans.profiles.rehearsal import make_latitude_checking_service
from signyard.plans.profiles.run import RunOptions
from signyard.sources.tables import read_table, get_table_path
from signyard.sources.workspace import new_folder_path, run_concurrently


def onboard_vendor_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: Service | None = None,
    organization_id: str = ORGANIZATION_ID,
    owner_id: str = OWNER_ID,
) -> DataFrame:
    """Process uploaded vendor files end to end: validate, ingest, clean, list, profile and link.

    Returns one row per cleaned site, with its listing, profile status and title, and links.
    ``out_dir`` contains every stage's output, the updated ``store`` and ``marketplace``, and a
    ``files`` report with each file's row counts by stage or the reason processing stopped.
    """

    def load_table(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    out_dir = out_dir or new_folder_path(spark, "onboarding")
    addresses = recorded_addresses(spark, data_dir)
    seller = Seller(organization_id, owner_id)
    job = Onboarding(spark, out_dir, get_or_create_store(spark, data_dir, out_dir))
    job.accept_and_clean(
        load_table("vendor_files"), load_fields(load_table("target_fields")), addresses
    )
    _, run = run_concurrently(
        spark,
        lambda: job.list_sites(
            addresses, load_table("category_entries"), seller, load_table("listings")
        ),
        lambda: job.profile_sites(
            service or make_latitude_checking_service(),
            load_table("profile_store"),
            RunOptions(input_name=get_table_path(data_dir, "vendor_files")),
            get_call_policy(spark, service),
        ),
    )
    run_concurrently(
        spark, lambda: job.link_sites(AS_OF), lambda: job.finish_profiles(run)
    )
    return job.report()
