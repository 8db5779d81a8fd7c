"""Arrow UDF that parses Form 4 ownership XML in a single pass.

``from_xml`` loses the text around nested markup in a footnote and the order of ``footnoteId``
elements at different depths. ``xpath`` reparses the document for every field and fails the job on
malformed XML. This UDF therefore handles the tree traversal; all downstream steps use the DataFrame API.
"""

import sys
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Element path of each field in the Form 4 schema.
_DOCUMENT_PATHS = {
    "issuer": "issuer/issuerName",
    "issuer_cik": "issuer/issuerCik",
    "ticker": "issuer/issuerTradingSymbol",
    "period_of_report": "periodOfReport",
    "remarks": "remarks",
}
_OWNER_PATHS = {
    "name": "reportingOwnerId/rptOwnerName",
    "cik": "reportingOwnerId/rptOwnerCik",
    "ten_percent": "reportingOwnerRelationship/isTenPercentOwner",
}
_TRANSACTION_PATHS = {
    "code": "transactionCoding/transactionCode",
    "date": "transactionDate/value",
    "shares": "transactionAmounts/transactionShares/value",
    "price": "transactionAmounts/transactionPricePerShare/value",
}


def _build_struct_type(
    paths: dict[str, str], **extra_fields: pa.DataType
) -> pa.StructType:
    return pa.struct({**dict.fromkeys(paths, pa.string()), **extra_fields})


_DOCUMENT_TYPE = _build_struct_type(
    _DOCUMENT_PATHS,
    owners=pa.list_(_build_struct_type(_OWNER_PATHS)),
    transactions=pa.list_(
        _build_struct_type(_TRANSACTION_PATHS, footnote_ids=pa.list_(pa.string()))
    ),
    footnotes=pa.map_(pa.string(), pa.string()),
    well_formed=pa.bool_(),
)


def _extract_text(element: Element | None) -> str:
    if element is None:
        return ""
    return ("".join(element.itertext()) if len(element) else element.text or "").strip()


def _find(element: Element, path: str) -> Element | None:
    """Return ``element.find(path)``, first trying a tag-by-tag lookup, which is much faster than a path search."""
    node = element
    for tag in path.split("/"):
        if (node := node.find(tag)) is None:
            return element.find(path)
    return node


def _extract_fields(
    element: Element, paths: dict[str, str], **extra_fields: object
) -> dict:
    return {
        name: _extract_text(_find(element, path)) or None
        for name, path in paths.items()
    } | extra_fields


def _get_footnote_ids(transaction: Element) -> list[str]:
    return [
        ref.get("id") for ref in transaction.iter("footnoteId") if "id" in ref.attrib
    ]


def _parse_document(body: str | None) -> dict:
    if not body:
        return {"well_formed": False}
    try:
        tree = ElementTree.fromstring(body)
    except ElementTree.ParseError:
        return {"well_formed": False}
    root = next(tree.iter("ownershipDocument"), tree)
    transactions = root.iterfind("nonDerivativeTable/nonDerivativeTransaction")
    return _extract_fields(
        root,
        _DOCUMENT_PATHS,
        owners=[
            _extract_fields(owner, _OWNER_PATHS)
            for owner in root.findall("reportingOwner")
        ],
        transactions=[
            _extract_fields(
                node, _TRANSACTION_PATHS, footnote_ids=_get_footnote_ids(node)
            )
            for node in transactions
        ],
        footnotes={
            note.get("id"): _extract_text(note)
            for note in root.iterfind("footnotes/footnote[@id!='']")
        },
        well_formed=True,
    )


@F.arrow_udf(from_arrow_schema(pa.schema(_DOCUMENT_TYPE)))
def parse_ownership(bodies: pa.Array) -> pa.Array:
    """Parse each document into a struct of trimmed fields, which are null if blank or if the XML is malformed."""
    return pa.array(
        [_parse_document(body) for body in bodies.to_pylist()], _DOCUMENT_TYPE
    )
