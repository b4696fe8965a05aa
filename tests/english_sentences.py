"""Synthetic everyday English sentences, labelled by sentiment."""

POSITIVE = """
A remarkable, fabulous quarter
This is easy and interesting
Chipmaker beats estimates, raises guidance
Analyst upgrades the carmaker
Not only good but great
The hotel staff could not have been more welcoming
We had a lovely afternoon by the lake
Her speech moved and inspired the whole room
The new bridge opened early and under budget
Doctors say the patient is recovering well
I would happily recommend this plumber to anyone
The soup was hot, fresh and delicious
Exports climbed for a third straight month
Local team lifts the trophy after a thrilling final
The children loved every minute of the show
What a generous thing to do
Our flight was smooth and the crew were friendly
Scientists hail a breakthrough against malaria
The update made the app faster and more reliable
He passed the exam with flying colours
Volunteers rescued all forty animals
The garden looks beautiful in spring
Wages are rising faster than prices
Thank you for your thoughtful letter
The instructions were clear and helpful
Retailer returns to profit
It is a comfortable chair at a reasonable price
The two countries signed a peace deal
Critics praise the young director's debut
The film was not bad at all
Factory adds jobs as orders pour in
She is a talented and dedicated teacher
Tourism is booming along the coast
I am so proud of you
The ending was slow but deeply satisfying
Customers are pleased with the redesign
The view from the top is breathtaking
Bank lifts dividend after a strong year
Everything arrived on time and in perfect condition
Air quality has improved across the city
The puppy is adorable
Investors cheered the merger
A witty, warm and wise little book
We finished the trip without any problems
The startup is thriving
His advice turned out to be invaluable
Farmers expect an abundant harvest
The concert exceeded expectations
Consumer confidence reaches a two-year peak
It was fun to see everybody again
The repair was quick and painless
Graduates celebrate in the town square
They make a wonderful couple
The medicine worked like a charm
Shares rebound on hopes of a deal
""".strip().splitlines()

NEGATIVE = """
Investors are afraid and miserable
Stocks tank on tariff woes
Analyst downgrades the carmaker
Retailer misses estimates, cuts outlook
The room was dirty and the bed uncomfortable
I regret ever buying this printer
Floods leave thousands homeless
The waiter was rude to my mother
Two drivers injured in motorway accident
The meeting was a complete waste of time
Airline cancels hundreds of flights
My laptop died after a week
Minister resigns amid bribery scandal
The plot is predictable and the acting wooden
Carmaker lays off a tenth of its staff
She felt lonely and ashamed
The software is slow, buggy and overpriced
Talks break down without a deal
Burglars stole the family's savings
This is not a good idea
The patient is in terrible pain
Home sales slid to a ten-year low
Nobody answered and nobody cared
The food was cold and tasteless
Regulator fines the lender for misleading customers
I am fed up with the constant delays
Wildfire destroys a mountain village
The results were deeply disappointing
Hospitals struggle with staff shortages
He lied to us again
Parents are furious about the closure
The start was promising but the rest was a mess
Data breach exposes millions of accounts
It smells awful in here
Builder defaults on its bonds
The instructions are confusing and incomplete
War forces families to flee
We were overcharged twice
The team suffered another humiliating defeat
Recession fears grip the markets
The road is dangerous at night
I don't trust them and I never liked them
Crop failure pushes farmers into debt
The lecture was long and tedious
Power outage paralyses the capital
Her condition has worsened overnight
The package arrived broken
Union accuses the firm of bullying
What a stupid mistake
Growth stalls as exports weaken
The service isn't reliable
Residents complain about the noise
The river is badly polluted
It was the saddest day of my life
Chain files for bankruptcy
""".strip().splitlines()

NEUTRAL = """
The meeting starts at nine
She bought a kilo of apples
The company will report on Tuesday
Paris is the capital of France
The train stops at every station
Parliament debates the budget today
He parked the car behind the house
The index closed unchanged
The recipe calls for two eggs
Bank names a new chief executive
""".strip().splitlines()
