"""The pharmacy-dispensing feed: everything specific to it, in one place.

The operators are generic; this profile tells them where the message keeps its
header, events, branches and products, which elements repeat, and how a
message version selects its XSD.
"""

from __future__ import annotations

# Message versions validated against the first XSD; any other or missing
# version is validated against the second one.
XSD_V1 = "xsdv1.xsd"
XSD_V2 = "xsdv2.xsd"
V1_VERSIONS = ("2.0.1", "2.0.2", "2.0.3", "2.0.4", "2.0.5")
VERSION_ROUTES = {XSD_V1: V1_VERSIONS}
DEFAULT_XSD = XSD_V2

# Namespace prefixes the landing zone puts on header and event tags.
TAG_PREFIXES = ("ns2", "ns3", "ns4")

# Leaves parsed as text whatever their declared or inferred type (product codes
# keep their leading zeros).
TYPE_OVERRIDES = {"cnk": "string", "intendedProduct": "string"}

# Paths below the message root.
HEADER = "unsigned.header"
HEADER_COLUMN = f"msg.{HEADER}"  # in a parsed message
EVENTS = "unsigned.eventFolder.events.event"
PRESCRIBED_BRANCH = "dispensedForSamePrescription"
UNPRESCRIBED_BRANCH = "dispensedWithoutPrescription"

# Elements that may repeat, as dotted paths below the message root.
REPEATABLE_PATHS = (
    "unsigned.eventFolder.events.event",
    f"{EVENTS}.{PRESCRIBED_BRANCH}",
    f"{EVENTS}.{UNPRESCRIBED_BRANCH}",
    f"{EVENTS}.{PRESCRIBED_BRANCH}.hcparty.id",
    f"{EVENTS}.{PRESCRIBED_BRANCH}.hcparty.type",
    f"{EVENTS}.{PRESCRIBED_BRANCH}.hcparty.name",
    f"{EVENTS}.{PRESCRIBED_BRANCH}.hcparty.address",
    f"{EVENTS}.{PRESCRIBED_BRANCH}.hcparty.telecom",
    f"{EVENTS}.{PRESCRIBED_BRANCH}.product",
    f"{EVENTS}.{UNPRESCRIBED_BRANCH}.product",
    f"{EVENTS}.pharmaceuticalCareActivities.drugRelatedProblem",
    f"{EVENTS}.pharmaceuticalCareActivities.drugRelatedProblem.cause",
    f"{EVENTS}.pharmaceuticalCareActivities.drugRelatedProblem.intervention",
    f"{EVENTS}.pharmaceuticalCareActivities.drugRelatedProblem.result",
    f"{EVENTS}.metaDataList.metaData",
) + tuple(
    f"{EVENTS}.{branch}.product.{p}"
    for branch in (PRESCRIBED_BRANCH, UNPRESCRIBED_BRANCH)
    for p in (
        "description.magistralPreparation.compound",
        "dispensation.administrationInstructions.site",
        "dispensation.administrationInstructions.dayperiod",
        "pharmaceuticalCare",
        "pharmaceuticalCare.productInformation",
        "pharmaceuticalCare.drugRelatedProblem",
    )
)

# Care-party identifier scheme that names the prescriber.
PRESCRIBER_ID_SCHEME = "ID-HCPARTY"

# A dispense is identified by these keys (nulls compare equal).
DISPENSE_KEY = ("messageID", "sessionID", "dispensationGUID")

# Envelope fields that describe the patient, in key order.
PATIENT_COLUMNS = ("patient", "patientBirthYear", "patientGender", "patientPostcode")
