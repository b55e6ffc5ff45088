"""Custom exceptions raised by the jobs."""


class SettingsError(ValueError):
    """A required setting is missing or conflicts with the stored state."""


class DataValidationError(ValueError):
    """The input failed a validation rule in strict mode."""


class WriteConflictError(OSError):
    """A concurrent writer committed first; this write was aborted and can be retried."""
