"""Working time analytics beyond the monthly reports: daily, weekly, pay band and workforce."""
