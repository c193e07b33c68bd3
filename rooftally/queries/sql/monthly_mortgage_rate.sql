SELECT year_month, observations, rate_30yr_fixed FROM monthly_rates
