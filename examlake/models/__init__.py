"""Statistical models that are fitted on, and applied to, whole tables."""


class ConvergenceError(RuntimeError):
    """Raised when a fit reaches its iteration limit without converging.

    No result is returned, since it would be indistinguishable from a converged one.
    """
