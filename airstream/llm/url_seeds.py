"""A small labelled table of URLs (invented hosts) that the URL filter learns from."""

# Hosts and paths that a crawl for training text should skip.
BLOCK = """
cheap-pills.test/buy
online-pills-shop.test/order/cheap
pills4less.test/viagra
best-casino.test/win
casino-royal-bonus.test/slots
win-big-casino.test/jackpot
free-bets.test/today
bets-and-odds.test/free-bet
sport-bet-bonus.test/bets
poker-win.test/free-chips
adult-video.test/xxx
adult-x-cams.test/live
xxx-tube.test/adult
hot-adult-dates.test/join
spam-mailer.test/send
spam-links.test/farm
link-farm.test/links
content-farm.test/article-spinner
ads-server.test/click
ads-track.test/pixel
track-click-ads.test/redirect
adserver-track.test/banner
popup-ads.test/offer
free-loans-now.test/apply
payday-loan-cash.test/cheap
replica-watches.test/cheap
cheap-replica-bags.test/sale
free-movies-stream.test/watch
crack-keygen.test/download
warez-download.test/free
win-free-phone.test/claim
bitcoin-doubler.test/win
seo-backlinks.test/buy
buy-followers.test/cheap
miracle-diet-pills.test/order
phishing-login.test/verify-account
"""

# Hosts and paths worth reading.
ALLOW = """
www.news-daily.test/world/2024
blog.gardening.test/en/tomatoes
university.test/research/papers
m.weather.test/forecast
library.test/catalogue/books
www.museum.test/exhibitions
blog.travel-notes.test/fr/paris
recipes.test/de/brot
www.science-journal.test/article/812
docs.software.test/manual/install
forum.photography.test/thread/44
city-council.test/minutes
www.history.test/es/roma
blog.teacher.test/lessons/3
hospital.test/patients/advice
m.football.test/en/report/19
www.music-review.test/albums
nature-trust.test/birds
www.railway.test/timetable
blog.astronomy.test/en/751
theatre.test/season
school.test/homework/help
www.farming.test/weekly/barley
www.courts.test/judgments
blog.knitting.test/patterns
parliament.test/debates/5
www.economics.test/en/briefing
m.cycling.test/routes/12
translation.test/fr/poems
www.engineering.test/bridges
blog.chess.test/games/77
archive.test/letters/1890
www.medicine.test/de/studie
festival.test/programme
blog.mountains.test/hikes
www.philosophy.test/essays/4
"""
