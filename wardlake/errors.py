"""Exceptions that library callers may want to handle."""


class LakeError(Exception):
    """Base class for errors that abort a job. Uncommitted changes are not visible to readers."""


class VersionError(LakeError):
    """The requested table version was never committed, or has expired."""


class CommitConflictError(LakeError):
    """Another writer committed to the table first."""


class NotVersionedError(LakeError):
    """The location contains unversioned files, which must be migrated before versioned writes."""


class SchemaError(LakeError):
    """The data or a requested column change is incompatible with the table's schema."""


class VerificationError(LakeError):
    """A job's output does not reconcile with its input."""


class QualityError(LakeError):
    """At least one data quality check failed."""


class RemovalPendingError(LakeError):
    """Rows are no longer readable through the table, but their files remain in ``folders`` written by other runs."""

    def __init__(self, folders: list[str]) -> None:
        super().__init__(
            "pending until these folders are removed; then run it again:\n"
            + "\n".join(folders)
        )
        self.folders = folders
