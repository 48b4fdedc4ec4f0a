"""OAuth 1 signatures with HMAC-SHA256 for GET requests."""

import base64
import hmac
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Credentials:
    """Token-based credentials. The secrets are left out of `repr`, and so out of logs."""

    consumer_key: str
    consumer_secret: str = field(repr=False)
    token: str
    token_secret: str = field(repr=False)
    realm: str = ""

    @property
    def fixed_parameters(self) -> dict[str, str]:
        return {
            "oauth_consumer_key": self.consumer_key,
            "oauth_signature_method": "HMAC-SHA256",
            "oauth_token": self.token,
            "oauth_version": "1.0",
        }

    def sign(self, base_string: str) -> str:
        """The signature of a base string, in Base64."""
        key = f"{_percent_encode(self.consumer_secret)}&{_percent_encode(self.token_secret)}"
        return base64.b64encode(
            hmac.digest(key.encode(), base_string.encode(), "sha256")
        ).decode()

    def header(
        self, url: str, query: Mapping[str, str], nonce: str, timestamp: int
    ) -> str:
        """The Authorization header of a request that is about to be sent (RFC 5849)."""
        oauth = self.fixed_parameters | {
            "oauth_nonce": nonce,
            "oauth_timestamp": str(timestamp),
        }
        pairs = sorted(
            (_percent_encode(name), _percent_encode(value))
            for name, value in (oauth | query).items()
        )
        parameters = "&".join(map("=".join, pairs))
        signature = self.sign(
            f"GET&{_percent_encode(url)}&{_percent_encode(parameters)}"
        )
        entries = {"realm": self.realm, **oauth, "oauth_signature": signature}
        return "OAuth " + ",".join(
            f'{name}="{_percent_encode(value)}"' for name, value in entries.items()
        )


def sign_requests(
    requests: DataFrame,
    credentials: Credentials,
    nonce: Column,
    timestamp: Column,
    query: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add `oauth_timestamp`, `base_string` and `signature` for each `url`, to be sent elsewhere.

    `timestamp` is in Unix seconds, and `query` has further parameters, null where a request lacks
    them. Only the HMAC runs in Python, as a key in an expression would show in plans and logs.
    """
    values = {
        name: F.lit(value) for name, value in credentials.fixed_parameters.items()
    }
    values |= {"oauth_nonce": nonce, "oauth_timestamp": F.col("oauth_timestamp")}
    for name, value in (query or {}).items():
        values[name] = F.replace(
            _form_encode(value.cast("string")), F.lit("+"), F.lit("%20")
        )
    pairs = [
        F.concat(F.lit(f"{name}="), values[name].cast("string"))
        for name in sorted(values)
    ]
    base_string = F.concat_ws(
        "&",
        F.lit("GET"),
        _form_encode(F.col("url")),
        _form_encode(F.concat_ws("&", *pairs)),
    )

    @F.arrow_udf("string")
    def sign(base_strings: pa.Array) -> pa.Array:
        return pa.array(map(credentials.sign, base_strings.to_pylist()), pa.string())

    return (
        requests.withColumn("oauth_timestamp", timestamp)
        .withColumn("base_string", base_string)
        .withColumn("signature", F.url_encode(sign("base_string")))
    )


def _percent_encode(text: str) -> str:
    return quote(text, safe="")


def _form_encode(text: Column) -> Column:
    """Keep letters, digits and _.-~, write a space as + and any other byte as %XX."""
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))
