SELECT machine, day, availability, performance, quality, rejects, oee FROM {{machine_day_oee}}
