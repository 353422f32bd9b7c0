"""Exceptions that callers can handle."""


class InvalidInput(ValueError):
    """A table, model or parameter is invalid."""


class TooFewPoints(InvalidInput):
    """The input has fewer points, or fewer distinct vectors, than the job needs."""


class ModelTooLarge(InvalidInput):
    """Data that every task must hold in memory exceeds its size limit."""


def require(condition: bool, message: str) -> None:
    """Raise `InvalidInput` with `message` unless `condition` holds."""
    if not condition:
        raise InvalidInput(message)
