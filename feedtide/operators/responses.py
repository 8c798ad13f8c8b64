"""Parse raw HTTP responses whose body is expected to be a JSON array of objects."""

from pyspark.sql import DataFrame

from feedtide.functions import evaluate_once
from feedtide.functions.json_values import extract_array_elements, document
from feedtide.session import JSON_SETTINGS, set_defaults

HTTP_OK = 200


def parse_response_elements(responses: DataFrame, element_schema: str) -> DataFrame:
    """Parse the body into ``elements``, which is null unless the status is 200 and the body is a JSON array."""
    set_defaults(responses.sparkSession, JSON_SETTINGS)
    body_expr = f"if(status = {HTTP_OK}, body, NULL)"
    parsed = responses.selectExpr("*", evaluate_once(document(body_expr), "document"))
    return parsed.selectExpr(
        "* EXCEPT (document)",
        f"{extract_array_elements(body_expr, 'document', element_schema)} AS elements",
    )
