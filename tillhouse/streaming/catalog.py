"""Registry of streaming jobs, keyed by target table name."""

from tillhouse.streaming.jobs import StreamJob
from tillhouse.streaming.logins import (
    CustomerLoginCount,
    FailedLoginAlerts,
    LoginFileLoader,
    SuccessfulLogins,
)
from tillhouse.streaming.orders import (
    BestSellerLeaderboard,
    FinishedOrderValue,
    OrderStatus,
)

STREAM_JOBS: dict[str, type[StreamJob]] = {
    job.table: job
    for job in (
        LoginFileLoader,
        SuccessfulLogins,
        CustomerLoginCount,
        FailedLoginAlerts,
        OrderStatus,
        FinishedOrderValue,
        BestSellerLeaderboard,
    )
}
