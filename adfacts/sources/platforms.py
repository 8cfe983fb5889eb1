"""The four advertising platforms as data.

A `Platform` names its raw report table and says which raw column plays each
role of the conformed layer. One generic `conform` (in `adfacts.operators`)
turns any of them into the fourteen conformed columns, so adding a platform
means adding a spec, not code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

from adfacts.schemas import INGESTED_AT, RECORD_ID

# Role of each conformed column, the rule that reads it, and its column name.
# rule: "date", "string" (ids), "as_is" (names, statuses), "double", "long".
ROLES = [
    ("date", "date", "data_registro"),
    ("account_id", "string", "conta_id"),
    ("account_name", "as_is", "conta_nome"),
    ("campaign_id", "string", "campanha_id"),
    ("campaign_name", "as_is", "campanha_nome"),
    ("campaign_status", "as_is", "campanha_status"),
    ("ad_id", "string", "anuncio_id"),
    ("ad_name", "as_is", "anuncio_nome"),
    ("ad_status", "as_is", "anuncio_status"),
    ("spend", "double", "investimento"),
    ("impressions", "long", "impressoes"),
    ("clicks", "long", "cliques"),
    ("conversions", "double", "conversoes"),
]
ROLE_NAMES = [r for r, _, _ in ROLES]

# Columns the LinkedIn ad roles take from the creatives join.
CREATIVE_ROLE_COLUMNS = {
    "ad_id": "creative_id",
    "ad_name": "creative_name",
    "ad_status": "creative_status",
}


@dataclass(frozen=True)
class Platform:
    key: str
    label: str
    table: str
    columns: dict[str, str | None]
    # Roles whose raw ids, with the date, identify one report row across versions.
    natural_key: tuple[str, ...] = ()

    def column(self, role: str) -> str | None:
        return self.columns.get(role)

    def bronze_schema(self) -> T.StructType:
        fields = [T.StructField(RECORD_ID, T.StringType(), True)]
        fields += [T.StructField(c, T.StringType(), True) for c in self.columns.values() if c is not None]
        fields.append(T.StructField(INGESTED_AT, T.TimestampType(), True))
        return T.StructType(fields)

    def with_creatives(self) -> "Platform":
        """The spec of the report joined to creatives: ad roles come from the creative."""
        cols = dict(self.columns)
        cols.update(CREATIVE_ROLE_COLUMNS)
        return Platform(self.key, self.label, self.table, cols, self.natural_key)


def _spec(**kw: str | None) -> dict[str, str | None]:
    return {role: kw.get(role) for role in ROLE_NAMES}


GOOGLE = Platform(
    key="google",
    label="Google Ads",
    table="googleads_adperformance",
    columns=_spec(
        date="Report__Date",
        account_id="Account__Account_Id",
        account_name="Account__Account_name",
        campaign_id="Campaign__Campaign_Id",
        campaign_name="Campaign__Campaign_name",
        campaign_status="Campaign__Campaign_status",
        ad_id="Ad__Ad_Id",
        ad_name="Ad__Ad_name",
        ad_status="Ad__Ad_status",
        spend="Cost__Amount_spend",
        impressions="Performance__Impressions",
        clicks="Performance__Clicks",
        conversions="Conversions__Conversions",
    ),
    natural_key=("account_id", "campaign_id", "ad_id"),
)

LINKEDIN = Platform(
    key="linkedin",
    label="LinkedIn Ads",
    table="linkedinads_ad_analytics_daily",
    columns=_spec(
        date="Report__Date",
        account_id="Account__Account_Id",
        account_name="Account__Account_name",
        campaign_id="Campaign__Campaign_Id",
        campaign_name="Campaign__Campaign_name",
        campaign_status="Campaign__Campaign_status",
        spend="Cost__Amount_spend",
        impressions="Performance__Impressions",
        clicks="Performance__Clicks",
        conversions="Performance__Conversions",
    ),
    natural_key=("account_id", "campaign_id"),
)

META = Platform(
    key="meta",
    label="Meta Ads",
    table="metaads_reports",
    columns=_spec(
        date="Report__Date",
        account_name="Account__Account_name",
        campaign_id="Campaign__Campaign_Id",
        campaign_name="Campaign__Campaign_name",
        spend="Cost__Amount_spend",
        impressions="Performance__Impressions",
        clicks="Performance__Clicks",
    ),
    natural_key=("campaign_id",),
)

MICROSOFT = Platform(
    key="microsoft",
    label="Microsoft Ads",
    table="microsoftads_ad",
    columns=_spec(
        date="TimePeriod",
        account_id="AccountId",
        account_name="AccountName",
        ad_id="AdId",
        ad_name="AdTitle",
        ad_status="AdStatus",
        spend="Spend",
        impressions="Impressions",
        clicks="Clicks",
        conversions="Conversions",
    ),
    natural_key=("account_id", "ad_id"),
)

PLATFORMS = (GOOGLE, LINKEDIN, META, MICROSOFT)
PLATFORM_LABELS = tuple(p.label for p in PLATFORMS)
CREATIVES_TABLE = "linkedinads_creatives"
CREATIVE_VERSIONS_TABLE = "linkedinads_creative_versions"
PUBLISHED_TABLE = "ad_facts_current"
LOAD_REQUESTS_TABLE = "load_requests"
