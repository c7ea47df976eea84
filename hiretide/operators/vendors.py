"""Per-vendor settings for applicant tracking systems. To add a vendor, extend `VENDORS`."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from hiretide.functions.sql import is_in
from hiretide.functions.text import lowercase_chars


@dataclass(frozen=True)
class Vendor:
    """A vendor's JSON path for each common column, plus its vendor-specific parsing rules."""

    name: str
    paths: Mapping[str, str]
    means_remote: Callable[[str], str]
    describes_in_html: bool
    omits_empty_job_list: bool


VENDORS = (
    Vendor(
        name="greenhouse",
        paths={
            "location_raw": "location.name",
            "department": "departments[0].name",
            "job_url": "absolute_url",
            "published_at": "first_published",
            "updated_at": "updated_at",
            "is_remote": "location.name",
            "description_text": "content",
        },
        means_remote=lambda location: f"contains({lowercase_chars(location)}, 'remote')",
        describes_in_html=True,
        omits_empty_job_list=False,
    ),
    Vendor(
        name="ashby",
        paths={
            "location_raw": "location",
            "department": "department",
            "team": "team",
            "employment_type": "employmentType",
            "job_url": "jobUrl",
            "published_at": "publishedAt",
            "compensation_summary": "compensation.compensationTierSummary",
            "is_remote": "isRemote",
            "description_text": "descriptionPlain",
        },
        means_remote=lambda flag: f"{flag} = 'true'",
        describes_in_html=False,
        omits_empty_job_list=True,
    ),
)

IS_SUPPORTED_VENDOR = is_in("ats", [vendor.name for vendor in VENDORS])
