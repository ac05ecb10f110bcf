"""Exceptions raised by lake jobs."""


class LakeError(RuntimeError):
    """Base class for errors that deliberately abort a job."""


class SchemaError(LakeError):
    """A table is missing a required column or uses a reserved name."""


class IntakeError(LakeError):
    """A release, snapshot or monthly file cannot be ingested as is."""


class OutputExistsError(LakeError):
    """The output already exists and overwrite was not requested."""


class IncompleteLakeError(LakeError):
    """A table or month that the job depends on is missing."""


class IntegrityError(LakeError):
    """Stored data has inconsistent keys, layout or row counts."""
